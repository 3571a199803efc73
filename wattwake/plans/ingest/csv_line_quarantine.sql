-- uses: judged_lines
SELECT file_id, line_no, vessel_id, reason, line AS raw_line
FROM judged_lines
WHERE reason IS NOT NULL
