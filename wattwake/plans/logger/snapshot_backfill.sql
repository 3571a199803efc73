-- uses: changed_values_only, change_routing
SELECT c.vessel_id, date_trunc('second', event_time) + INTERVAL 1 SECOND AS ts,
       count(*) OVER (PARTITION BY c.vessel_id, ts) AS changes,
       (last_value(CASE WHEN code = 'soc' THEN [value] END IGNORE NULLS) OVER cache)[1] AS soc,
       (last_value(CASE WHEN code = 'voltage' THEN [value] END IGNORE NULLS) OVER cache)[1] AS voltage,
       (last_value(CASE WHEN code = 'current' THEN [value] END IGNORE NULLS) OVER cache)[1] AS current_a,
       (last_value(CASE WHEN code = 'gps_lat' THEN [value] END IGNORE NULLS) OVER cache)[1] AS gps_lat,
       (last_value(CASE WHEN code = 'gps_lon' THEN [value] END IGNORE NULLS) OVER cache)[1] AS gps_lon,
       (last_value(CASE WHEN code = 'gps_speed' THEN [value] END IGNORE NULLS) OVER cache)[1] AS gps_speed
FROM changed_values_only c JOIN change_routing USING (event_id)
WHERE outcome = 'logged'
WINDOW cache AS (PARTITION BY c.vessel_id ORDER BY event_time, event_id)
QUALIFY row_number() OVER (PARTITION BY c.vessel_id, ts ORDER BY event_time DESC, event_id DESC) = 1
