-- Each change once, with a finite value and its routing.
WITH once AS (
    SELECT event_id, vessel_id, event_time, received_at, service, path, text,
           CASE WHEN isfinite(value) THEN value END AS value,
           array_to_string(string_split(service, '.')[1:3], '.') AS service_class, count(*) AS deliveries
    FROM value_changes
    GROUP BY ALL
), routed AS (
    SELECT c.*, m.code AS listed,
           CASE WHEN EXISTS (SELECT 1 FROM ignored_services WHERE starts_with(service, prefix)) THEN 'ignored'
                WHEN c.service_class NOT IN (SELECT service_class FROM monitor_list) THEN 'unknown_class'
                WHEN m.path IS NULL THEN 'unknown_path'
                WHEN coalesce(m.code, '') = '' THEN 'no_code'
                ELSE 'logged' END AS outcome
    FROM once c LEFT JOIN monitor_list m ON m.service_class = c.service_class AND m.path = c.path
)
SELECT *, CASE WHEN outcome = 'logged' THEN listed END AS code,
       received_at <= event_time + INTERVAL 10 SECOND AS on_time
FROM routed
