-- uses: metered_rows, strict_clean_rows, strict_engine_usage
SELECT vessel_id, count(*) FILTER (motion IS NOT NULL AND engine_on) AS both_rows,
       count(*) FILTER (motion IS NOT NULL AND NOT engine_on) AS strict_only_rows,
       count(*) FILTER (motion IS NULL AND engine_on) AS flagged_only_rows,
       count(*) FILTER (motion IS NULL AND NOT engine_on) AS neither_rows,
       coalesce(max(u.distance_nm), 0) AS strict_distance_nm, max(cumulative_distance_nm) AS flagged_distance_nm,
       coalesce(max(u.engine_hours), 0) AS strict_engine_hours, max(m.engine_hours) AS flagged_engine_hours
FROM metered_rows m
LEFT JOIN strict_clean_rows USING (vessel_id, source_file, line_no)
LEFT JOIN strict_engine_usage u USING (vessel_id)
GROUP BY vessel_id
