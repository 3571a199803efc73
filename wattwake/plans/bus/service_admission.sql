WITH judged AS (
    SELECT *, array_to_string(string_split(service, '.')[1:3], '.') AS class,
           list_filter(scan_items, lambda item: item.path = '/DeviceInstance')[1].value AS published,
           CASE WHEN service IN ('com.example.settings', 'com.example.platform')
                     OR starts_with(service, 'com.example.canbus.') THEN 0
                WHEN isfinite(published) THEN try_cast(trunc(published) AS BIGINT) END AS instance
    FROM service_events
), outcomes AS (
    SELECT *,
           CASE WHEN new_owner = '' THEN 'vanished'
                WHEN EXISTS (SELECT 1 FROM ignored_services WHERE starts_with(service, prefix)) THEN 'ignored'
                WHEN class NOT IN (SELECT service_class FROM monitor_list) THEN 'unknown_class'
                WHEN scan_items IS NULL THEN 'scan_failed'
                WHEN instance IS NULL THEN 'no_instance'
                ELSE 'admitted' END AS outcome
    FROM judged
)
SELECT service_event_id, vessel_id, service, class AS service_class, outcome,
       CASE WHEN outcome = 'admitted' THEN instance END AS device_instance
FROM outcomes
