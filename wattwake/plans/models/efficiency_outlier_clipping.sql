-- uses: efficiency_rows
WITH RECURSIVE passes AS (
    SELECT vessel_id, bin_no, 0 AS rounds, count(*) AS size, list(efficiency) AS remaining
    FROM efficiency_rows
    GROUP BY vessel_id, bin_no
    HAVING count(*) >= 3
    UNION ALL
    SELECT vessel_id, bin_no, rounds + 1, size, list_filter(remaining, lambda e: abs(e - mean) <= 3 * std) AS close
    FROM (SELECT *, list_avg(remaining) AS mean, list_stddev_samp(remaining) AS std FROM passes)
    WHERE list_min(remaining) < list_max(remaining) AND len(close) < len(remaining)
)
SELECT vessel_id, bin_no, rounds, len(remaining) AS kept, size - kept AS removed,
       list_avg(remaining) AS efficiency_mean, list_stddev_samp(remaining) AS efficiency_std
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY vessel_id, bin_no)
