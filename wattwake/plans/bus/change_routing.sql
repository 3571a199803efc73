-- uses: routed_changes
SELECT event_id, vessel_id, service, path, service_class, outcome, code
FROM routed_changes
