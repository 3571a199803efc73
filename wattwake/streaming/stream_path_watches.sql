-- uses: routed_changes
SELECT watch_id, event_id, vessel_id, event_time, value, text
FROM path_watches w JOIN routed_changes c USING (vessel_id, service, path)
WHERE c.event_time >= started_at
  AND NOT EXISTS (SELECT 1 FROM service_events e
                  WHERE e.vessel_id = w.vessel_id AND e.service = w.service AND new_owner = ''
                    AND e.event_time BETWEEN started_at AND c.event_time)
