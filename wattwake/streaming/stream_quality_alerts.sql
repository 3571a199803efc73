-- uses: flagged_rows
SELECT vessel_id, time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(earlier) AS window_start, count(*) AS row_count,
       count(*) FILTER (NOT (valid_voltage AND valid_current)) AS bad_electrical,
       count(*) FILTER (NOT valid_gps) AS bad_gps
FROM (SELECT *, unnest([0, 5]) AS earlier FROM flagged_rows WHERE ts IS NOT NULL)
GROUP BY ALL
HAVING bad_electrical > row_count / 2 OR bad_gps > row_count / 2
