-- uses: live_updates AS updates, tick_snapshots
SELECT * FROM tick_snapshots
