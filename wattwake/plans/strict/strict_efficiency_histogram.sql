-- uses: strict_rows
WITH ranges AS (
    SELECT vessel_id, CASE WHEN min(efficiency) = max(efficiency) THEN 0.5 ELSE 0 END AS margin,
           min(efficiency) - margin AS lo, max(efficiency) + margin AS hi, list(efficiency) AS efficiencies
    FROM strict_rows
    WHERE efficiency IS NOT NULL
    GROUP BY vessel_id
)
SELECT vessel_id, bin_no::INTEGER AS bin_no,
       lo + (hi - lo) * bin_no / 50 AS bin_low, lo + (hi - lo) * (bin_no + 1) / 50 AS bin_high,
       len(list_filter(efficiencies, lambda e: least(floor((e - lo) / (hi - lo) * 50), 49) = bin_no)) AS frequency
FROM (SELECT *, unnest(range(50)) AS bin_no FROM ranges)
