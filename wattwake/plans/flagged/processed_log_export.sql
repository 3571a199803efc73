-- uses: metered_rows
SELECT vessel_id, source_file, line_no, ts, soc, voltage, current_a, gps_lat, gps_lon, gps_speed,
       distance_nm, cumulative_distance_nm, speed_knots, engine_watts, engine_current, engine_idling,
       engine_seconds, engine_hours, idling_seconds, idling_hours, engine_efficiency
FROM metered_rows
