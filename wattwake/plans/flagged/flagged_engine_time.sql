-- uses: metered_rows
SELECT vessel_id, source_file, line_no, ts, engine_seconds, engine_hours, idling_seconds, idling_hours
FROM metered_rows
