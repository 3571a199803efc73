-- uses: track_rows
WITH firsts AS (
    SELECT * EXCLUDE (knots, watts, seq, step_us), count(*) OVER alike AS copies
    FROM track_rows
    WINDOW alike AS (PARTITION BY vessel_id, ts, soc, voltage, current_a, gps_lat, gps_lon, gps_speed,
                                  CASE WHEN ts IS NULL THEN seq END)
    QUALIFY seq = min(seq) OVER alike
)
SELECT *, count(ts) OVER (PARTITION BY vessel_id, ts) > 1 AS ts_conflict
FROM firsts
