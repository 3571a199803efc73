-- uses: admitted_paths
SELECT service_event_id, a.path, a.vessel_id, a.service, in_scan, count(DISTINCT event_id) AS signals,
       in_scan OR signals > 0 AS seen
FROM admitted_paths a
LEFT JOIN value_changes c ON c.vessel_id = a.vessel_id AND c.service = a.service AND c.path = a.path
                         AND c.event_time >= a.event_time AND c.event_time < until
GROUP BY service_event_id, a.path, a.vessel_id, a.service, in_scan
