-- uses: flagged_rows
WITH linked AS (
    SELECT *, coalesce(lag(engine_on) OVER track AND step_us <= 61000000, false) AS continues,
           (engine_watts + lag(engine_watts) OVER track) / 2 * engine_us / 3.6e9 AS step_wh
    FROM flagged_rows
    WHERE ts IS NOT NULL
    WINDOW track AS (PARTITION BY vessel_id ORDER BY seq)
), numbered AS (
    SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY vessel_id ORDER BY seq) AS run_no
    FROM linked
    WHERE engine_on
)
SELECT vessel_id, run_no, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS row_count,
       (epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 AS seconds, sum(idling_us) / 1e6 AS idling_seconds,
       max(engine_watts) AS peak_watts, coalesce(sum(step_wh), 0) AS energy_wh
FROM numbered
GROUP BY vessel_id, run_no
