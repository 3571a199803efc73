-- uses: fix_legs AS legs, geodesic_lengths
SELECT vessel_id, source_file, line_no, ts, nm AS jump_nm, step_us / 1e6 AS step_seconds,
       CASE WHEN nm IS NULL THEN 'impossible_latitude'
            WHEN coalesce(step_us, 0) = 0 THEN 'no_time'
            WHEN nm * 3600 / step_seconds > 12 THEN 'too_fast'
            ELSE 'logging_gap' END AS cause
FROM legs LEFT JOIN geodesic_lengths USING (vessel_id, seq)
WHERE lat1 IS NOT NULL AND (nm IS NULL OR nm > 0.1)
