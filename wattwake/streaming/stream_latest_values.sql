-- uses: routed_changes
SELECT vessel_id, code, event_id, event_time, service, value
FROM routed_changes
WHERE code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vessel_id, code ORDER BY event_time DESC, event_id DESC) = 1
