-- uses: flagged_rows
-- Rows, engine time and idling time per vessel and day.
SELECT vessel_id, ts::DATE AS log_date, count(*) AS row_count, sum(engine_us) AS engine_us,
       sum(idling_us) AS idling_us
FROM flagged_rows
WHERE ts IS NOT NULL
GROUP BY ALL
