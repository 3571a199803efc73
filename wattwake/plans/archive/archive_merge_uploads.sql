-- uses: track_rows, uploaded_rows, file_headers
WITH merged AS (
    SELECT *, 'kept' AS origin
    FROM track_rows old
    WHERE NOT EXISTS (
        SELECT 1 FROM file_headers f WHERE f.loads AND f.vessel_id = old.vessel_id AND f.file_path = old.source_file)
    UNION ALL
    SELECT *, CASE WHEN (vessel_id, source_file) IN (SELECT (vessel_id, source_file) FROM track_rows)
                   THEN 'replaced' ELSE 'added' END
    FROM uploaded_rows
)
SELECT * EXCLUDE (knots, watts, seq, step_us) FROM merged
