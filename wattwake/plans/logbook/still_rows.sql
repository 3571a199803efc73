-- uses: track_rows
-- The rows in which a boat lies still at a known position, with their grid cell.
SELECT vessel_id, seq, ts, floor(gps_lat * 1000)::INTEGER AS lat, floor(gps_lon * 1000)::INTEGER AS lon
FROM track_rows
WHERE knots >= 0 AND knots < 0.5 AND gps_lat <> 0 AND gps_lon <> 0
  AND abs(gps_lat) <= 90 AND gps_lon >= -180 AND gps_lon < 180
