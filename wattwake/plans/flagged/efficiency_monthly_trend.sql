-- uses: efficiency_rows
WITH expected AS (
    SELECT *, avg(efficiency) OVER (PARTITION BY vessel_id, bin_no) AS usual
    FROM efficiency_rows
    WHERE ts IS NOT NULL
), months AS (
    SELECT vessel_id, date_trunc('month', ts)::DATE AS log_month, count(*) AS data_points,
           avg(efficiency) AS efficiency_mean, sum(efficiency) / sum(usual) AS efficiency_index
    FROM expected
    GROUP BY ALL
)
SELECT *, lag(efficiency_index) OVER (PARTITION BY vessel_id ORDER BY log_month) AS previous_index
FROM months
