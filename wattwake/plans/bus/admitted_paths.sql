-- uses: service_spans, service_admission
-- Every admitted connection with each monitored path of its class and what the scan found there.
SELECT service_event_id, vessel_id, service, event_time, until, device_instance, m.path, code,
       list_filter(scan_items, lambda item: item.path = m.path) AS found, len(found) > 0 AS in_scan,
       CASE WHEN isfinite(found[1].value) THEN found[1].value END AS scanned
FROM service_spans
JOIN service_admission USING (service_event_id, vessel_id, service)
JOIN monitor_list m USING (service_class)
WHERE outcome = 'admitted'
