-- uses: efficiency_rows
SELECT date_trunc('month', ts)::DATE AS log_month, bin_no, count(*) AS data_points,
       avg(efficiency) AS efficiency_mean, stddev_samp(efficiency) AS efficiency_std, avg(watts) AS power_mean,
       300 * avg(voltage) / power_mean * (bin_no + 0.5) AS theoretical_range_nm
FROM efficiency_rows
WHERE ts IS NOT NULL
GROUP BY log_month, bin_no
HAVING count(*) >= 3
