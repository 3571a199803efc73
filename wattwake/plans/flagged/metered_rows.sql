-- uses: flagged_rows, fix_legs AS legs, geodesic_lengths
-- Every row with its segment and all running totals.
WITH segments AS (
    SELECT flagged_rows.*, CASE WHEN nm <= 0.1 THEN nm WHEN valid_gps THEN 0 END AS distance_nm
    FROM flagged_rows LEFT JOIN geodesic_lengths USING (vessel_id, seq)
)
SELECT *, coalesce(sum(distance_nm) OVER so_far, 0) AS cumulative_distance_nm,
       sum(engine_us) OVER so_far / 1e6 AS engine_seconds, engine_seconds / 3600 AS engine_hours,
       sum(idling_us) OVER so_far / 1e6 AS idling_seconds, idling_seconds / 3600 AS idling_hours
FROM segments
WINDOW so_far AS (PARTITION BY vessel_id ORDER BY seq)
