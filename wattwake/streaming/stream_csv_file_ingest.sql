-- uses: csv_folder_ingest
SELECT vessel_id, ts::DATE AS log_date, count(DISTINCT source_file) AS files, count(*) AS row_count,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM csv_folder_ingest
GROUP BY ALL
