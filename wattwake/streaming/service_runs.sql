-- The runs as the standing service sees them: a vessel's last one goes on unless it has stopped cleanly.
SELECT r.* REPLACE (
    CASE WHEN clean_stop IS NOT TRUE
              AND row_number() OVER (PARTITION BY vessel_id ORDER BY started_at DESC, run_id DESC) = 1
         THEN greatest(started_at, latest) ELSE ended_at END AS ended_at)
FROM main.logger_runs r
LEFT JOIN (SELECT vessel_id, max(event_time) AS latest FROM value_changes GROUP BY ALL) USING (vessel_id)
