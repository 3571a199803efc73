-- uses: logger_stream_to_daily_logs
-- The live logger's snapshots as a log in which the run decides between equal times.
SELECT *, '' AS source_file, run_id AS line_no FROM logger_stream_to_daily_logs
