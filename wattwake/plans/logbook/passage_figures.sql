-- uses: trip_rows, still_rows, mooring_cells
-- The logbook of passages, but for the count of waypoints, which takes iteration.
WITH steps AS (
    SELECT *, CASE WHEN step_us <= 61000000 THEN step_us / 3.6e9 END AS step_hours,
           CASE WHEN voltage BETWEEN 45 AND 70 AND abs(current_a) <= 300 THEN current_a < -0.5 END AS driven
    FROM trip_rows
), trips AS (
    SELECT vessel_id, trip_no, min(ts) AS start_ts, max(ts) AS end_ts, min(seq) AS first_seq, max(seq) AS last_seq,
           coalesce(sum(distance_nm), 0) AS distance_nm,
           coalesce(sum(step_hours) FILTER (driven), 0) AS motoring_hours,
           coalesce(sum(step_hours) FILTER (NOT driven), 0) AS sailing_hours,
           coalesce(sum(watts * step_hours) FILTER (driven AND watts <= 11000), 0) AS motoring_wh
    FROM steps
    GROUP BY ALL
), rests AS (
    SELECT vessel_id, seq, ts, place FROM still_rows LEFT JOIN mooring_cells USING (lat, lon)
), ends AS (
    SELECT t.*, CASE WHEN start_ts - a.ts <= INTERVAL 300 SECOND THEN a.place END AS origin,
           CASE WHEN b.ts - end_ts <= INTERVAL 300 SECOND THEN b.place END AS destination
    FROM trips t
    ASOF LEFT JOIN rests a ON a.vessel_id = t.vessel_id AND t.first_seq > a.seq
    ASOF LEFT JOIN rests b ON b.vessel_id = t.vessel_id AND t.last_seq < b.seq
)
SELECT vessel_id, trip_no, start_ts, end_ts, origin[1] AS from_lat_cell, origin[2] AS from_lon_cell,
       destination[1] AS to_lat_cell, destination[2] AS to_lon_cell, distance_nm, motoring_hours, sailing_hours,
       motoring_wh
FROM ends
