-- uses: routed_changes, changed_values_only
SELECT service_class, path, outcome, sum(deliveries)::BIGINT AS deliveries, count(*) AS signals,
       count(DISTINCT vessel_id) AS vessels, count(*) FILTER (value IS NULL) AS invalid_signals,
       count(is_real) AS real_changes, real_changes / signals AS change_rate
FROM routed_changes LEFT JOIN (SELECT event_id, true AS is_real FROM changed_values_only) USING (event_id)
GROUP BY service_class, path, outcome
