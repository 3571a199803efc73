-- uses: strict_rows AS legs, geodesic_lengths
SELECT vessel_id, source_file, line_no, ts, coalesce(nm, 0) AS distance_nm, step_us / 1e6 AS step_seconds,
       NOT (is_first OR coalesce(step_us <= 300000000, false)) AS is_gap
FROM legs LEFT JOIN geodesic_lengths USING (vessel_id, seq)
