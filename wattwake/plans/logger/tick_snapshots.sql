-- uses: accepted_runs
-- The rows that the runs write for `updates` (run_id, event_time, rank, code, value), trying every tick.
WITH ticks AS (
    SELECT *, unnest(generate_series(started_at, ended_at, to_microseconds(tick_us))) AS ts FROM accepted_runs
), triggered AS (
    SELECT t.*, CASE WHEN ts = started_at THEN 'start'
                     WHEN u.event_time >= ts - to_microseconds(tick_us) THEN 'change' END AS cause
    FROM ticks t ASOF LEFT JOIN updates u ON u.run_id = t.run_id AND t.ts > u.event_time
), written AS (
    SELECT *, epoch_us(ts) - max(epoch_us(ts)) FILTER (cause IS NOT NULL) OVER (PARTITION BY run_id ORDER BY ts)
               AS quiet_us
    FROM triggered
    QUALIFY quiet_us % (ceil(heartbeat_us / tick_us)::BIGINT * tick_us) = 0
)
SELECT w.run_id, ts, w.vessel_id, coalesce(cause, 'heartbeat') AS reason,
       arg_max_null(value, rank) FILTER (code = 'soc') AS soc,
       arg_max_null(value, rank) FILTER (code = 'voltage') AS voltage,
       arg_max_null(value, rank) FILTER (code = 'current') AS current_a,
       arg_max_null(value, rank) FILTER (code = 'gps_lat') AS gps_lat,
       arg_max_null(value, rank) FILTER (code = 'gps_lon') AS gps_lon,
       arg_max_null(value, rank) FILTER (code = 'gps_speed') AS gps_speed
FROM written w LEFT JOIN updates u ON u.run_id = w.run_id AND u.event_time < ts
GROUP BY ALL
