-- uses: judged_lines
SELECT vessel_id, file_path AS source_file, line_no, try_cast(stamp AS TIMESTAMP) AS ts,
       try_cast(numbers[1] AS DOUBLE) AS soc, try_cast(numbers[2] AS DOUBLE) AS voltage,
       try_cast(numbers[3] AS DOUBLE) AS current_a, try_cast(numbers[4] AS DOUBLE) AS gps_lat,
       try_cast(numbers[5] AS DOUBLE) AS gps_lon, try_cast(numbers[6] AS DOUBLE) AS gps_speed
FROM judged_lines
WHERE reason IS NULL
