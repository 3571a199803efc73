-- uses: routed_changes
WITH steps AS (
    SELECT *, lag(service) OVER feed <> service AND event_time - lag(event_time) OVER feed <= INTERVAL 60 SECOND
               AS takeover,
           abs(value - lag(value) OVER feed) AS jump
    FROM routed_changes
    WHERE code IS NOT NULL
    WINDOW feed AS (PARTITION BY vessel_id, code ORDER BY event_time, event_id)
)
SELECT vessel_id, code, service, count(*) AS signals, count(*) FILTER (takeover) AS takeovers,
       max(jump) FILTER (takeover) AS max_jump,
       row_number() OVER (PARTITION BY vessel_id, code ORDER BY signals DESC, service) = 1 AS is_main
FROM steps
GROUP BY vessel_id, code, service
QUALIFY count(*) OVER (PARTITION BY vessel_id, code) > 1
