-- uses: flagged_rows
WITH steps AS (
    SELECT *, valid_voltage AND valid_current AS is_valid,
           CASE WHEN is_valid AND lag(is_valid) OVER (PARTITION BY vessel_id ORDER BY seq)
                     AND step_us <= 61000000 THEN step_us / 3.6e9 END AS step_hours
    FROM flagged_rows
    WHERE ts IS NOT NULL
)
SELECT vessel_id, ts::DATE AS log_date,
       coalesce(sum(watts * step_hours) FILTER (current_a > 0), 0) AS charged_wh,
       coalesce(sum(watts * step_hours) FILTER (current_a < 0), 0) AS drawn_wh,
       coalesce(sum(-current_a * step_hours) FILTER (current_a < 0), 0) AS drawn_ah,
       drawn_ah / 300 AS full_cycles, min(voltage) FILTER (is_valid) AS min_voltage, min(soc) AS min_soc
FROM steps
GROUP BY vessel_id, log_date
