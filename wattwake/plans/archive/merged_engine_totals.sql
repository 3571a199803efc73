-- uses: archive_merge_uploads AS sensor_log, daily_engine_totals
-- The daily totals after the uploads have been merged.
SELECT * FROM daily_engine_totals
