-- uses: file_headers, file_lines
WITH currents AS (
    SELECT file_id, line_no, fields[list_position(names, 'current')] AS field, try_cast(field AS DOUBLE) AS amps
    FROM file_lines
    WHERE shape_fault IS NULL
      AND (field IS NULL OR regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
)
SELECT vessel_id, file_path, count(line_no) AS total_rows, min(amps) AS min_current, max(amps) AS max_current,
       count(*) FILTER (amps < 0) AS negative_rows,
       100 * negative_rows / nullif(total_rows, 0) AS negative_pct,
       count(*) FILTER (amps <= -2) AS engine_rows,
       min(amps) FILTER (amps <= -2) AS engine_min, max(amps) FILTER (amps <= -2) AS engine_max
FROM file_headers LEFT JOIN currents USING (file_id)
WHERE is_candidate AND list_contains(names, 'current')
GROUP BY vessel_id, file_path
