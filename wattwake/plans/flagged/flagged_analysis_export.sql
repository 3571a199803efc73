-- uses: csv_folder_ingest AS sensor_log, flagged_headline
SELECT * FROM flagged_headline
