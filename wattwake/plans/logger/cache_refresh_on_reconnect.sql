-- uses: routed_changes, admitted_paths
WITH updates AS (
    SELECT vessel_id, code, event_time, false AS is_change, service_event_id AS id, path, service, scanned AS value
    FROM admitted_paths WHERE code <> ''
    UNION ALL
    SELECT vessel_id, code, event_time, true, event_id, path, service, value
    FROM routed_changes WHERE code IS NOT NULL
), replayed AS (
    SELECT *, (lag(CASE WHEN is_change OR value IS NOT NULL THEN [value] END IGNORE NULLS) OVER cache)[1] AS cached
    FROM updates
    WINDOW cache AS (PARTITION BY vessel_id, code ORDER BY event_time, is_change, id, path)
)
SELECT id AS service_event_id, path, vessel_id, service, code, cached AS value_before,
       coalesce(value, cached) AS value_after, value IS NOT NULL AS refreshed
FROM replayed
WHERE NOT is_change
