-- uses: routed_changes, accepted_runs
-- The changes that reach each run in time and alter a value.
SELECT run_id, event_time, row_number() OVER (PARTITION BY run_id ORDER BY event_time, event_id) AS rank,
       code, value
FROM accepted_runs JOIN routed_changes USING (vessel_id)
WHERE code IS NOT NULL AND on_time AND event_time BETWEEN started_at AND ended_at
QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY run_id, service, path ORDER BY event_time, event_id)
