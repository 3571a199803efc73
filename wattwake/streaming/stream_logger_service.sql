-- uses: service_runs AS logger_runs, service_monitor_list AS monitor_list, accepted_runs, live_updates AS updates, tick_snapshots
WITH readings AS (
    SELECT s.run_id, s.vessel_id, s.ts, c.code, arg_max_null(u.value, u.rank) AS value
    FROM tick_snapshots s
    CROSS JOIN (SELECT DISTINCT code FROM monitor_list WHERE code <> '') c
    LEFT JOIN updates u ON u.run_id = s.run_id AND u.code = c.code AND u.event_time < s.ts
    GROUP BY ALL
), logs AS (
    SELECT vessel_id, 'log_' || strftime(ts, '%Y%m%d') || '.csv' AS file_name, code, count(*) AS row_count,
           max(ts) AS last_ts, count(value) AS value_count, min(value) AS min_value, max(value) AS max_value
    FROM readings
    GROUP BY ALL
)
SELECT *, (SELECT min(a.ended_at) FROM accepted_runs a JOIN logger_runs USING (run_id)
           WHERE clean_stop AND a.vessel_id = l.vessel_id AND a.ended_at > l.last_ts + INTERVAL 30 DAY) AS removed_at
FROM logs l
