-- uses: admitted_paths, routed_changes
WITH connected AS (
    SELECT DISTINCT request_id, service_event_id
    FROM value_requests r JOIN admitted_paths a USING (vessel_id, service)
    WHERE a.event_time <= asked_at AND asked_at < until
), stored AS (
    SELECT r.*, CASE WHEN c.event_id IS NULL THEN scanned ELSE c.value END AS held,
           CASE WHEN k.service_event_id IS NULL THEN 'no_service'
                WHEN a.path IS NULL THEN 'not_monitored'
                WHEN c.event_id IS NULL AND NOT in_scan THEN 'never_seen'
                WHEN held IS NULL THEN 'invalid'
                ELSE 'found' END AS status
    FROM value_requests r
    LEFT JOIN connected k USING (request_id)
    LEFT JOIN admitted_paths a ON a.service_event_id = k.service_event_id AND a.path = r.path
    LEFT JOIN routed_changes c ON c.vessel_id = r.vessel_id AND c.service = r.service AND c.path = r.path
                              AND c.event_time BETWEEN a.event_time AND asked_at
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY c.event_time DESC, c.event_id DESC) = 1
)
SELECT request_id, vessel_id, status, CASE WHEN status = 'found' THEN held ELSE default_value END AS answer
FROM stored
