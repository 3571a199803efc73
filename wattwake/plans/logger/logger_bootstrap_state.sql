-- uses: routed_changes AS signals, startup_values
SELECT * FROM startup_values
