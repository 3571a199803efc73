-- uses: strict_track_segments, strict_operation_breakdown
WITH steps AS (
    SELECT vessel_id, coalesce(sum(step_seconds) FILTER (NOT is_gap), 0) AS engine_seconds,
           engine_seconds / 3600 AS engine_hours, count(*) FILTER (is_gap) AS large_gaps,
           avg(step_seconds) FILTER (NOT is_gap) AS avg_interval_seconds, sum(distance_nm) AS distance_nm
    FROM strict_track_segments
    GROUP BY vessel_id
    HAVING count(*) >= 2
)
SELECT steps.*,
       CASE WHEN distance_nm > 0 AND engine_hours > 0 THEN distance_nm / engine_hours END AS avg_speed_knots,
       CASE WHEN engine_hours > 0 THEN avg_watts * engine_hours / 1000 END AS energy_kwh
FROM steps JOIN strict_operation_breakdown USING (vessel_id)
