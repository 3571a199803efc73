-- uses: flagged_summary_stats
-- The ten figures that the whole flagged analysis reports.
SELECT vessel_id, total_distance_nm, total_engine_hours, total_idling_hours, avg_engine_efficiency,
       max_speed_knots, avg_engine_power, max_engine_power, data_points, valid_gps_points, efficiency_data_points
FROM flagged_summary_stats
