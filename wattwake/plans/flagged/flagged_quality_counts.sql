-- uses: flagged_rows
SELECT vessel_id, count(*) AS total_rows, count(*) FILTER (NOT valid_voltage) AS invalid_voltage,
       count(*) FILTER (NOT valid_current) AS invalid_current, count(*) FILTER (NOT valid_gps) AS invalid_gps,
       count(*) FILTER (knots > 12) AS over_speed, count(*) FILTER (engine_on AND watts > 11000) AS over_power,
       count(*) FILTER (ts IS NULL) AS missing_ts,
       count(*) FILTER (valid_voltage AND valid_current AND valid_gps AND coalesce(knots, 0) <= 12
                        AND NOT (engine_on AND watts > 11000) AND ts IS NOT NULL) AS clean_rows
FROM flagged_rows
GROUP BY vessel_id
