-- uses: replayed_updates AS updates, tick_snapshots
SELECT * FROM tick_snapshots
