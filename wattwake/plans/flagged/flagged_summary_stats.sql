-- uses: metered_rows
SELECT vessel_id, max(cumulative_distance_nm) AS total_distance_nm, max(engine_hours) AS total_engine_hours,
       max(idling_hours) AS total_idling_hours, count(*) AS data_points,
       count(*) FILTER (valid_gps) AS valid_gps_points, count(engine_efficiency) AS efficiency_data_points,
       avg(engine_efficiency) AS avg_engine_efficiency, min(engine_efficiency) AS min_engine_efficiency,
       max(engine_efficiency) AS max_engine_efficiency, max(speed_knots) AS max_speed_knots,
       avg(engine_watts) FILTER (engine_watts > 0) AS avg_engine_power,
       max(engine_watts) FILTER (engine_watts > 0) AS max_engine_power
FROM metered_rows
GROUP BY vessel_id
