-- uses: daily_engine_totals AS old, merged_engine_totals AS new
SELECT vessel_id, log_date, new.row_count, new.engine_us / 1e6 AS engine_seconds,
       new.idling_us / 1e6 AS idling_seconds,
       CASE WHEN old.row_count IS NULL THEN 'inserted'
            WHEN new.row_count IS NULL THEN 'deleted'
            WHEN (old.row_count, old.engine_us, old.idling_us) = (new.row_count, new.engine_us, new.idling_us)
                THEN 'unchanged'
            ELSE 'updated' END AS change
FROM old FULL JOIN new USING (vessel_id, log_date)
