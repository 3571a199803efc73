-- uses: track_rows
WITH linked AS (
    SELECT *, coalesce(gps_lat = lag(gps_lat) OVER track AND gps_lon = lag(gps_lon) OVER track
                       AND gps_speed = lag(gps_speed) OVER track AND step_us <= 61000000, false) AS continues
    FROM track_rows
    WHERE ts IS NOT NULL
    WINDOW track AS (PARTITION BY vessel_id ORDER BY seq)
), numbered AS (
    SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY vessel_id ORDER BY seq) AS stretch
    FROM linked
)
SELECT vessel_id, row_number() OVER (PARTITION BY vessel_id ORDER BY stretch) AS period_no,
       min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS row_count, gps_lat, gps_lon, gps_speed
FROM numbered
WHERE gps_lat <> 0 AND gps_lon <> 0 AND knots >= 0.5
GROUP BY vessel_id, stretch, gps_lat, gps_lon, gps_speed
HAVING count(DISTINCT ts) >= 5
