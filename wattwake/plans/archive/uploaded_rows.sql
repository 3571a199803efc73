-- uses: csv_folder_ingest AS sensor_log, track_rows
-- The rows of the uploaded files, with finite readings.
SELECT * FROM track_rows
