-- uses: track_rows
SELECT vessel_id, coalesce('log_' || strftime(ts, '%Y%m%d') || '.csv', 'undated.csv') AS file_name,
       count(*) AS row_count, min(ts) AS first_ts, max(ts) AS last_ts,
       6 * count(*) - count(soc) - count(voltage) - count(current_a)
           - count(gps_lat) - count(gps_lon) - count(gps_speed) AS missing_readings
FROM track_rows
GROUP BY ALL
