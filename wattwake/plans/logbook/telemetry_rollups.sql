-- uses: flagged_rows
SELECT vessel_id, grain, date_trunc(grain, ts) AS period_start, count(*) AS row_count,
       min(voltage) FILTER (valid_voltage) AS min_voltage, max(voltage) FILTER (valid_voltage) AS max_voltage,
       avg(engine_watts) AS avg_watts, avg(speed_knots) AS avg_knots, avg(engine_efficiency) AS avg_efficiency,
       arg_max(soc, seq) AS last_soc
FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain FROM flagged_rows WHERE ts IS NOT NULL)
GROUP BY ALL
