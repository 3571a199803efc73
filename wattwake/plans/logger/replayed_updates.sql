-- uses: callback_signals AS signals, startup_values, admitted_paths, accepted_runs
-- Everything that writes to a run's cache when raw traffic is replayed.
WITH traffic AS (
    SELECT vessel_id, event_time, 0 AS kind, service_event_id AS id, path, code, scanned AS value
    FROM admitted_paths WHERE code <> '' AND scanned IS NOT NULL
    UNION ALL
    SELECT vessel_id, event_time, 1, event_id, path, code, value FROM signals WHERE code <> ''
)
SELECT run_id, event_time, row_number() OVER (PARTITION BY run_id ORDER BY event_time, kind, id, path) AS rank,
       code, value
FROM accepted_runs JOIN traffic USING (vessel_id)
WHERE event_time > started_at AND event_time <= ended_at
UNION ALL
SELECT run_id, started_at - INTERVAL 1 DAY, 0, code, value
FROM startup_values JOIN accepted_runs USING (run_id)
