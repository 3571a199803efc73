-- uses: routed_changes, accepted_runs
WITH sensors AS (
    SELECT *, unnest((SELECT list(DISTINCT code) FROM monitor_list WHERE code <> '')) AS code
    FROM accepted_runs
    WHERE ended_at > started_at
), marks AS (
    SELECT run_id, code, vessel_id, ended_at, unnest([started_at, ended_at]) AS mark FROM sensors
    UNION
    SELECT run_id, code, vessel_id, ended_at, event_time
    FROM sensors JOIN routed_changes USING (vessel_id, code)
    WHERE on_time AND value IS NOT NULL AND event_time BETWEEN started_at AND ended_at
)
SELECT run_id, code, lag(mark) OVER (PARTITION BY run_id, code ORDER BY mark) AS silent_from, vessel_id,
       mark AS silent_until, (epoch_us(mark) - epoch_us(silent_from)) / 1e6 AS silent_seconds,
       mark <> ended_at AS recovered
FROM marks
QUALIFY silent_seconds > 300
