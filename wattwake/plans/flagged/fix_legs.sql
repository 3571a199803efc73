-- uses: track_rows
-- Every fix with the position and time of the fix before it.
SELECT vessel_id, seq, source_file, line_no, ts, epoch_us(ts) - lag(epoch_us(ts)) OVER track AS step_us,
       lag(gps_lat) OVER track AS lat1, lag(gps_lon) OVER track AS lon1, gps_lat AS lat2, gps_lon AS lon2
FROM track_rows
WHERE gps_lat <> 0 AND gps_lon <> 0
WINDOW track AS (PARTITION BY vessel_id ORDER BY seq)
