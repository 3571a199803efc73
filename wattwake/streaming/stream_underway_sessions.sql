-- uses: routed_changes
WITH speeds AS (
    SELECT vessel_id, event_time, event_id, value * 1.94384::DOUBLE AS knots,
           coalesce(event_time - lag(event_time) OVER history > INTERVAL 300 SECOND, true) AS departs
    FROM routed_changes
    WHERE code = 'gps_speed' AND on_time AND knots BETWEEN 0.5 AND 12
    WINDOW history AS (PARTITION BY vessel_id ORDER BY event_time, event_id)
), numbered AS (
    SELECT *, count(*) FILTER (departs) OVER (PARTITION BY vessel_id ORDER BY event_time, event_id) AS session_no
    FROM speeds
)
SELECT vessel_id, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS signals,
       avg(knots) AS avg_knots, max(knots) AS max_knots
FROM numbered
GROUP BY vessel_id, session_no
