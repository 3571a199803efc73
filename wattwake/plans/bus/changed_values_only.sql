-- uses: routed_changes
SELECT event_id, vessel_id, service, path, event_time, value,
       lag(value) OVER (PARTITION BY vessel_id, service, path ORDER BY event_time, event_id) AS old_value
FROM routed_changes
QUALIFY value IS DISTINCT FROM old_value
