-- uses: trip_rows
SELECT vessel_id, trip_no, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS points, max(knots) AS max_knots,
       coalesce(sum(distance_nm), 0) AS distance_nm,
       count(*) FILTER (engine_on AND NOT engine_idling) AS motoring_points
FROM trip_rows
GROUP BY ALL
