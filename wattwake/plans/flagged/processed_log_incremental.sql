-- uses: metered_rows
WITH carried AS (
    SELECT *, last_value(CASE WHEN valid_gps THEN gps_lat END IGNORE NULLS) OVER so_far AS last_lat,
           last_value(CASE WHEN valid_gps THEN gps_lon END IGNORE NULLS) OVER so_far AS last_lon
    FROM metered_rows
    WHERE ts IS NOT NULL
    WINDOW so_far AS (PARTITION BY vessel_id ORDER BY seq)
)
SELECT vessel_id, year(ts)::INTEGER AS log_year, seq AS total_rows, ts AS last_ts,
       cumulative_distance_nm, engine_seconds, idling_seconds, last_lat, last_lon
FROM carried
QUALIFY seq = max(seq) OVER (PARTITION BY vessel_id, year(ts))
