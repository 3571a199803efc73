SELECT *, CASE WHEN min_interval_ms <= 100 THEN 'min_too_small'
               WHEN max_interval_ms <= min_interval_ms THEN 'max_not_above_min'
               WHEN max_interval_ms > 600000 THEN 'max_too_large'
               ELSE 'accepted' END AS verdict
FROM (SELECT run_id, vessel_id, coalesce(buffer_size, 30) AS buffer_size,
             coalesce(min_interval_ms, 1000) AS min_interval_ms, coalesce(max_interval_ms, 60000) AS max_interval_ms
      FROM logger_runs)
