-- uses: track_rows
-- Every row with its flags and metrics, and the time that it adds to each hour meter.
WITH flagged AS (
    SELECT *, coalesce(voltage BETWEEN 45 AND 70, false) AS valid_voltage,
           coalesce(current_a BETWEEN -300 AND 300, false) AS valid_current,
           coalesce(gps_lat <> 0 AND gps_lon <> 0, false) AS valid_gps,
           CASE WHEN knots > 0 AND knots <= 12 THEN knots END AS speed_knots,
           valid_voltage AND valid_current AND current_a < 0 AS engine_on,
           engine_on AND current_a >= -0.5 AS engine_idling,
           CASE WHEN NOT engine_on THEN NULL WHEN watts > 11000 THEN 0 ELSE watts END AS engine_watts,
           CASE WHEN NOT engine_on THEN NULL WHEN watts > 11000 THEN 0 ELSE -current_a END AS engine_current,
           CASE WHEN engine_watts > 0 AND NOT engine_idling THEN engine_watts / speed_knots END
               AS engine_efficiency
    FROM track_rows
)
SELECT *,
       CASE WHEN engine_on AND lag(engine_on) OVER track AND step_us <= 61000000 THEN step_us ELSE 0 END
           AS engine_us,
       CASE WHEN engine_idling AND lag(engine_idling) OVER track AND step_us <= 61000000 THEN step_us ELSE 0 END
           AS idling_us
FROM flagged
WINDOW track AS (PARTITION BY vessel_id ORDER BY seq)
