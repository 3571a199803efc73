-- uses: logger_config_validation
-- The runs that log anything, with their intervals in microseconds.
SELECT run_id, r.vessel_id, started_at, ended_at,
       v.min_interval_ms::BIGINT * 1000 AS tick_us, v.max_interval_ms::BIGINT * 1000 AS heartbeat_us
FROM logger_runs r JOIN logger_config_validation v USING (run_id)
WHERE verdict = 'accepted'
