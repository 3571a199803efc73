-- uses: metered_rows
SELECT vessel_id, source_file, line_no, ts, distance_nm, cumulative_distance_nm
FROM metered_rows
