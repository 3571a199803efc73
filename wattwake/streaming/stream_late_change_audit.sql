SELECT vessel_id, date_trunc('hour', event_time) AS hour_start, count(*) AS deliveries,
       count(DISTINCT event_id) AS signals,
       count(DISTINCT event_id) FILTER (received_at > event_time + INTERVAL 10 SECOND) AS late_signals,
       max(epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS max_delay_seconds
FROM value_changes
GROUP BY ALL
