-- uses: strict_rows
SELECT vessel_id, source_file, line_no, ts, knots AS speed_knots, abs(current_a) AS current_consumption,
       watts AS power_watts, CASE WHEN knots >= 0.5 THEN 'moving' ELSE 'idle' END AS motion
FROM strict_rows
