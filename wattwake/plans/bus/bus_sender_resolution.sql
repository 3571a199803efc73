-- uses: service_spans
SELECT message_id, m.vessel_id, sender, service, service_event_id
FROM bus_messages m
LEFT JOIN service_spans s ON s.vessel_id = m.vessel_id AND new_owner = sender AND new_owner <> ''
                         AND s.event_time <= m.event_time AND m.event_time < until
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY s.event_time DESC, service_event_id DESC) = 1
