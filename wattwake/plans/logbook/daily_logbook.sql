-- uses: metered_rows
SELECT vessel_id, ts::DATE AS log_date, count(*) AS row_count, coalesce(sum(distance_nm), 0) AS distance_nm,
       sum(engine_us) / 3.6e9 AS engine_hours, sum(idling_us) / 3.6e9 AS idling_hours,
       max(speed_knots) AS max_knots, arg_min(soc, seq) AS first_soc, arg_max(soc, seq) AS last_soc,
       max(cumulative_distance_nm) AS odometer_nm
FROM metered_rows
WHERE ts IS NOT NULL
GROUP BY ALL
