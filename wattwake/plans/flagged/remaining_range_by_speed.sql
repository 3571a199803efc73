-- uses: flagged_speed_bins, track_rows
WITH charges AS (
    SELECT vessel_id, arg_max(soc, seq) AS last_soc, max(ts) AS soc_ts
    FROM track_rows
    WHERE ts IS NOT NULL AND soc BETWEEN 0 AND 100
    GROUP BY vessel_id
)
SELECT vessel_id, bin_no, last_soc, soc_ts, theoretical_range_nm * last_soc / 100 AS remaining_nm,
       remaining_nm / (bin_no + 0.5) AS remaining_hours,
       row_number() OVER (PARTITION BY vessel_id ORDER BY round(theoretical_range_nm, 6) DESC, bin_no DESC) = 1
           AS is_best
FROM flagged_speed_bins LEFT JOIN charges USING (vessel_id)
