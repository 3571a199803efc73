-- uses: bus_message_decode, bus_sender_resolution, admitted_paths
WITH entries AS (
    SELECT message_id, path, d.vessel_id, d.event_time, a.service, device_instance, code, service_event_id,
           scanned, CASE WHEN isfinite(value) THEN value END AS value
    FROM bus_message_decode d
    JOIN bus_sender_resolution USING (message_id)
    JOIN admitted_paths a USING (service_event_id, path)
)
SELECT message_id, path, vessel_id, event_time, service, device_instance, code, value,
       CASE WHEN row_number() OVER store = 1 THEN scanned ELSE lag(value) OVER store END AS old_value
FROM entries
WINDOW store AS (PARTITION BY service_event_id, path ORDER BY event_time, message_id)
QUALIFY value IS DISTINCT FROM old_value
