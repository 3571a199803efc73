WITH announced AS (
    SELECT * FROM service_events
    WINDOW history AS (PARTITION BY vessel_id, service ORDER BY event_time, service_event_id)
    QUALIFY event_time IS DISTINCT FROM lag(event_time) OVER history OR new_owner <> lag(new_owner) OVER history
), followed AS (
    SELECT *, new_owner <> '' AS appears, lead(new_owner <> '') OVER history AS next_appears,
           lead(epoch_us(event_time)) OVER history - epoch_us(event_time) AS lasts_us
    FROM announced
    WINDOW history AS (PARTITION BY vessel_id, service ORDER BY event_time, service_event_id)
)
SELECT vessel_id, service, count(*) FILTER (appears) AS appearances, count(*) FILTER (NOT appears) AS vanishings,
       coalesce(sum(lasts_us) FILTER (appears AND NOT next_appears), 0) / 1e6 AS connected_seconds,
       count(*) FILTER (appears AND next_appears) AS unclosed,
       count(*) FILTER (NOT appears AND next_appears AND lasts_us <= 300000000) AS dropouts,
       max(event_time) AS last_event_time, bool_or(appears AND next_appears IS NULL) AS present
FROM followed
GROUP BY ALL
