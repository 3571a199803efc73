-- uses: service_spans, service_admission
SELECT vessel_id, service, service_class, device_instance, new_owner AS owner, event_time AS present_since
FROM service_spans JOIN service_admission USING (service_event_id, vessel_id, service)
WHERE until = 'infinity' AND outcome = 'admitted'
