-- uses: flagged_speed_bins
SELECT bin_no, vessel_id, efficiency_mean, count(*) OVER (PARTITION BY bin_no) AS vessels,
       rank() OVER (PARTITION BY bin_no ORDER BY round(efficiency_mean, 6)) AS fleet_rank,
       median(efficiency_mean) OVER (PARTITION BY bin_no) AS fleet_median,
       efficiency_mean / fleet_median AS ratio_to_median
FROM flagged_speed_bins
