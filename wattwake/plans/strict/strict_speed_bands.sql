-- uses: strict_rows
SELECT vessel_id,
       CASE WHEN knots < 2 THEN '0-2' WHEN knots < 4 THEN '2-4' WHEN knots < 6 THEN '4-6' ELSE '6-8' END AS band,
       count(*) AS data_points, avg(efficiency) AS avg_efficiency, avg(watts) AS avg_watts
FROM strict_rows
WHERE efficiency IS NOT NULL AND knots < 8
GROUP BY ALL
