-- uses: accepted_runs, admitted_paths
-- The first value of each run and code, given the monitor's `signals`.
WITH stored AS (
    SELECT run_id, a.code, a.service, a.path, CASE WHEN s.event_id IS NULL THEN scanned ELSE s.value END AS value
    FROM accepted_runs r
    JOIN admitted_paths a ON a.vessel_id = r.vessel_id AND a.event_time <= started_at AND started_at < until
    LEFT JOIN signals s ON s.vessel_id = a.vessel_id AND s.service = a.service AND s.path = a.path
                       AND s.event_time BETWEEN a.event_time AND started_at
    QUALIFY row_number() OVER (PARTITION BY run_id, a.service, a.path ORDER BY s.event_time DESC, event_id DESC) = 1
), chosen AS (
    SELECT * FROM stored WHERE value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, code ORDER BY service, path) = 1
), wanted AS (
    SELECT run_id, vessel_id, unnest((SELECT list(DISTINCT code) FROM monitor_list WHERE code <> '')) AS code
    FROM accepted_runs
)
SELECT run_id, code, vessel_id, service, value
FROM wanted LEFT JOIN chosen USING (run_id, code)
