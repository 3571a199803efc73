-- uses: efficiency_rows
SELECT vessel_id, bin_no, bin_no || '.0-' || (bin_no + 1) || '.0' AS speed_bin, count(*) AS data_points,
       avg(efficiency) AS efficiency_mean, stddev_samp(efficiency) AS efficiency_std,
       avg(watts) AS power_mean, avg(voltage) AS voltage_mean,
       300 * voltage_mean / power_mean * (bin_no + 0.5) AS theoretical_range_nm
FROM efficiency_rows
GROUP BY vessel_id, bin_no
HAVING count(*) >= 3
