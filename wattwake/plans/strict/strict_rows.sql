-- uses: track_rows
-- The strict rows, each with the position and time of the strict row before it.
SELECT * EXCLUDE (step_us),
       CASE WHEN knots >= 0.5 AND watts / knots <= 2000 THEN watts / knots END AS efficiency,
       row_number() OVER track = 1 AS is_first, epoch_us(ts) - lag(epoch_us(ts)) OVER track AS step_us,
       lag(gps_lat) OVER track AS lat1, lag(gps_lon) OVER track AS lon1, gps_lat AS lat2, gps_lon AS lon2
FROM track_rows
WHERE gps_lat IS NOT NULL AND gps_lon IS NOT NULL AND NOT (gps_lat = 0 AND gps_lon = 0)
  AND knots <= 8 AND current_a <= -0.3::DOUBLE AND watts <= 11000
WINDOW track AS (PARTITION BY vessel_id ORDER BY seq)
