-- uses: flagged_rows
SELECT vessel_id, source_file, line_no, ts, valid_voltage, valid_current, valid_gps, speed_knots,
       engine_on, engine_idling, engine_watts, engine_current, engine_efficiency
FROM flagged_rows
