-- uses: admitted_paths, bus_monitor_callbacks, bus_sender_resolution, bus_message_decode
WITH last_changes AS (
    SELECT service_event_id, path, c.value, sent_text, shown_text, c.event_time AS changed_at,
           count(*) OVER store AS changes
    FROM bus_monitor_callbacks c
    JOIN bus_sender_resolution USING (message_id)
    JOIN bus_message_decode USING (message_id, path)
    WINDOW store AS (PARTITION BY service_event_id, path)
    QUALIFY row_number() OVER (store ORDER BY c.event_time DESC, message_id DESC) = 1
)
SELECT vessel_id, service, path, device_instance,
       CASE WHEN changes > 0 THEN value ELSE scanned END AS value,
       CASE WHEN changes > 0 THEN sent_text ELSE found[1].text END AS sent_text,
       CASE WHEN changes > 0 THEN shown_text ELSE found[1].text END AS shown_text,
       changed_at, coalesce(changes, 0) AS changes
FROM admitted_paths LEFT JOIN last_changes USING (service_event_id, path)
WHERE until = 'infinity'
