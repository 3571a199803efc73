WITH days AS (
    SELECT vessel_id, ts::DATE AS log_date, count(*) AS row_count FROM sensor_log GROUP BY ALL
)
SELECT *, (max(log_date) OVER (PARTITION BY vessel_id) - log_date)::INTEGER AS age_days,
       CASE WHEN age_days > 30 THEN 'expire' ELSE 'keep' END AS action
FROM days
