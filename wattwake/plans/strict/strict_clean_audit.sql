-- uses: track_rows
WITH fates AS (
    SELECT vessel_id,
           CASE WHEN gps_lat IS NULL OR gps_lon IS NULL OR gps_speed IS NULL THEN 1
                WHEN gps_lat = 0 AND gps_lon = 0 THEN 2
                WHEN voltage IS NULL OR current_a IS NULL THEN 3
                WHEN knots > 8 THEN 4
                WHEN current_a >= 0 THEN 5
                WHEN current_a > -0.3::DOUBLE THEN 6
                WHEN watts > 11000 THEN 7
                ELSE 8 END AS fails_at,
           unnest(range(1, 8))::INTEGER AS stage_no
    FROM track_rows
)
SELECT vessel_id, stage_no,
       ['missing_gps', 'zero_position', 'missing_electrical', 'over_speed', 'charging', 'low_draw',
        'over_power'][stage_no] AS stage,
       count(*) FILTER (fails_at = stage_no) AS removed, count(*) FILTER (fails_at > stage_no) AS kept
FROM fates
GROUP BY vessel_id, stage_no
