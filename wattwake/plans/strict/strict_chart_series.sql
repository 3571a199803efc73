-- uses: strict_rows
SELECT 'power_vs_speed' AS chart, vessel_id, source_file, line_no, ts, knots AS x, watts AS y
FROM strict_rows
UNION ALL
SELECT 'efficiency_vs_speed', vessel_id, source_file, line_no, ts, knots, efficiency
FROM strict_rows WHERE efficiency IS NOT NULL
UNION ALL
SELECT 'efficiency_over_time', vessel_id, source_file, line_no, ts, NULL, efficiency
FROM strict_rows WHERE efficiency IS NOT NULL AND ts IS NOT NULL
