-- uses: track_rows
WITH usable AS (
    SELECT * FROM track_rows WHERE current_a BETWEEN -300 AND 300 AND soc > 0 AND soc < 100
), by_hour AS (
    SELECT b.vessel_id, sum(b.current_a * b.step_us / 3.6e9) AS x, round(sum(b.soc - a.soc), 6) AS y
    FROM usable a JOIN usable b ON a.vessel_id = b.vessel_id AND a.seq + 1 = b.seq
    WHERE b.step_us > 0 AND b.step_us <= 61000000
    GROUP BY b.vessel_id, date_trunc('hour', b.ts)
)
SELECT vessel_id, count(*) AS hours_used,
       CASE WHEN sum(x * y) > 0 THEN 100 * sum(x * x) / sum(x * y) END AS capacity_ah,
       capacity_ah / 300 AS ratio_to_assumed
FROM by_hour
GROUP BY vessel_id
