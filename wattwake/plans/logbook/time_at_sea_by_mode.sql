-- uses: flagged_rows
WITH modes AS (
    SELECT vessel_id, date_trunc('month', ts)::DATE AS log_month,
           CASE WHEN knots IS NULL OR knots NOT BETWEEN 0 AND 12 THEN 'unknown'
                WHEN knots < 0.5 THEN 'stationary'
                WHEN NOT (valid_voltage AND valid_current) THEN 'underway'
                WHEN current_a < -0.5 THEN 'motoring'
                ELSE 'sailing' END AS mode,
           count(*) AS row_count, coalesce(sum(step_us) FILTER (step_us <= 61000000), 0) / 3.6e9 AS hours
    FROM flagged_rows
    WHERE ts IS NOT NULL
    GROUP BY ALL
)
SELECT *, hours / nullif(sum(hours) OVER (PARTITION BY vessel_id, log_month), 0) AS share
FROM modes
