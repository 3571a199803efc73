-- uses: flagged_rows
WITH linked AS (
    SELECT *, valid_voltage AND valid_current AND current_a > 0 AS charging,
           coalesce(lag(charging) OVER track AND step_us <= 61000000, false) AS continues,
           (current_a + lag(current_a) OVER track) / 2 * step_us / 3.6e9 AS step_ah,
           (watts + lag(watts) OVER track) / 2 * step_us / 3.6e9 AS step_wh
    FROM flagged_rows
    WHERE ts IS NOT NULL
    WINDOW track AS (PARTITION BY vessel_id ORDER BY seq)
), numbered AS (
    SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY vessel_id ORDER BY seq) AS session_no
    FROM linked
    WHERE charging
)
SELECT vessel_id, session_no, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS row_count,
       max(current_a) AS peak_amps, coalesce(sum(step_ah) FILTER (continues), 0) AS charge_ah,
       coalesce(sum(step_wh) FILTER (continues), 0) AS energy_wh,
       arg_min(soc, seq) AS start_soc, arg_max(soc, seq) AS end_soc
FROM numbered
GROUP BY ALL
