-- uses: log_file_validation, judged_lines
SELECT file_id, f.vessel_id, f.file_path, status,
       count(line_no) FILTER (reason IS NULL) AS loaded_rows, count(reason) AS bad_lines,
       min(try_cast(stamp AS TIMESTAMP)) FILTER (reason IS NULL) AS first_ts,
       max(try_cast(stamp AS TIMESTAMP)) FILTER (reason IS NULL) AS last_ts
FROM log_file_validation f LEFT JOIN judged_lines USING (file_id)
GROUP BY ALL
