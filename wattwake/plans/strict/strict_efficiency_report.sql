-- uses: csv_folder_ingest AS sensor_log, strict_operation_breakdown, strict_engine_usage
SELECT vessel_id, data_points, first_ts, last_ts, coalesce(distance_nm, 0) AS distance_nm, avg_watts, max_watts,
       avg_knots, max_knots, avg_efficiency, idle_points, moving_points,
       coalesce(engine_hours, 0) AS engine_hours, coalesce(large_gaps, 0) AS large_gaps, energy_kwh
FROM strict_operation_breakdown LEFT JOIN strict_engine_usage USING (vessel_id)
