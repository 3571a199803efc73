-- Every snapshot with finite readings, its place in the vessel's track and the time since the row before.
WITH cleaned AS (
    SELECT vessel_id, source_file, line_no, ts,
           CASE WHEN isfinite(soc) THEN soc END AS soc,
           CASE WHEN isfinite(voltage) THEN voltage END AS voltage,
           CASE WHEN isfinite(current_a) THEN current_a END AS current_a,
           CASE WHEN isfinite(gps_lat) THEN gps_lat END AS gps_lat,
           CASE WHEN isfinite(gps_lon) THEN gps_lon END AS gps_lon,
           CASE WHEN isfinite(gps_speed) THEN gps_speed END AS gps_speed
    FROM sensor_log
)
SELECT *, gps_speed * 1.94384::DOUBLE AS knots, voltage * abs(current_a) AS watts,
       row_number() OVER track AS seq, epoch_us(ts) - lag(epoch_us(ts)) OVER track AS step_us
FROM cleaned
WINDOW track AS (PARTITION BY vessel_id ORDER BY ts NULLS LAST, source_file, line_no)
