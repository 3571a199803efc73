-- uses: file_headers, current_profile_by_file AS profiles
WITH taken AS (
    SELECT vessel_id, file_path FROM file_headers WHERE is_candidate
    QUALIFY row_number() OVER (PARTITION BY vessel_id ORDER BY file_path) <= 5
)
SELECT vessel_id, count(*) AS files_taken, max(file_path) AS last_file, count(p.total_rows) AS files_profiled,
       coalesce(sum(p.total_rows), 0)::BIGINT AS total_rows,
       coalesce(sum(p.engine_rows), 0)::BIGINT AS engine_rows,
       100 * sum(p.engine_rows) / nullif(sum(p.total_rows), 0) AS engine_pct
FROM taken LEFT JOIN profiles p USING (vessel_id, file_path)
GROUP BY vessel_id
