-- uses: strict_rows
SELECT vessel_id, count(*) AS data_points, min(ts) AS first_ts, max(ts) AS last_ts,
       avg(watts) AS avg_watts, max(watts) AS max_watts,
       count(*) FILTER (knots < 0.5) AS idle_points, count(*) FILTER (knots >= 0.5) AS moving_points,
       avg(watts) FILTER (knots < 0.5) AS avg_idle_watts, avg_idle_watts / 24 AS avg_idle_amps,
       avg(knots) FILTER (efficiency IS NOT NULL) AS avg_knots,
       max(knots) FILTER (efficiency IS NOT NULL) AS max_knots, avg(efficiency) AS avg_efficiency
FROM strict_rows
GROUP BY vessel_id
