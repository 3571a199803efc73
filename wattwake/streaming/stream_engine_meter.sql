-- uses: metered_rows
SELECT vessel_id, count(*) AS row_count, max(ts) AS last_ts, max(engine_hours) AS engine_hours,
       max(idling_hours) AS idling_hours, max(cumulative_distance_nm) AS odometer_nm
FROM metered_rows
WHERE ts IS NOT NULL
GROUP BY vessel_id
