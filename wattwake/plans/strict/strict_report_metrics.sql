-- uses: strict_operation_breakdown, strict_speed_bands, strict_engine_usage
WITH sections (section_no, section, metrics) AS (
    VALUES (1, 'overview', ['data_points']),
           (2, 'power', ['avg_watts', 'max_watts']),
           (3, 'speed', ['avg_knots', 'max_knots']),
           (4, 'efficiency', ['avg_efficiency']),
           (6, 'breakdown', ['idle_points', 'moving_points', 'avg_idle_watts', 'avg_idle_amps'])
)
SELECT vessel_id, section, metric, section_no, value
FROM (UNPIVOT strict_operation_breakdown ON COLUMNS(* EXCLUDE (vessel_id, first_ts, last_ts))
      INTO NAME metric VALUE value)
JOIN (SELECT section_no, section, unnest(metrics) AS metric FROM sections) USING (metric)
UNION ALL
SELECT vessel_id, 'band ' || band, metric, 5, value
FROM (UNPIVOT strict_speed_bands ON COLUMNS(* EXCLUDE (vessel_id, band)) INTO NAME metric VALUE value)
UNION ALL
SELECT vessel_id, 'usage', metric, 7, value
FROM (UNPIVOT strict_engine_usage ON COLUMNS(* EXCLUDE (vessel_id)) INTO NAME metric VALUE value)
