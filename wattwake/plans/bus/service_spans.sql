-- Every service event with the time until which it is its service's current one.
SELECT *, coalesce(lead(event_time) OVER history, 'infinity') AS until
FROM service_events
WINDOW history AS (PARTITION BY vessel_id, service ORDER BY event_time, service_event_id)
