-- uses: track_rows
SELECT b.vessel_id, a.ts AS gap_start, b.ts AS gap_end, b.step_us / 1e6 AS gap_seconds,
       b.step_us > 300000000 AS is_large, a.soc AS soc_before, b.soc AS soc_after,
       a.source_file = b.source_file AS same_file
FROM track_rows a JOIN track_rows b ON a.vessel_id = b.vessel_id AND a.seq + 1 = b.seq
WHERE b.step_us > 61000000
