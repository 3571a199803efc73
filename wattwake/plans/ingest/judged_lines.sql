-- uses: file_lines
-- The data lines of the files that load, with the reason why a line is bad.
SELECT file_id, vessel_id, file_path, line_no, line,
       fields[list_position(names, 'timestamp')] AS stamp,
       list_transform(['soc', 'voltage', 'current', 'gps_lat', 'gps_lon', 'gps_speed'],
                      lambda name: fields[list_position(names, name)]) AS numbers,
       CASE WHEN shape_fault IS NOT NULL THEN shape_fault
            WHEN NOT regexp_full_match(stamp, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
                 OR starts_with(stamp, '0000')
                 OR (stamp IS NOT NULL AND try_cast(stamp AS TIMESTAMP) IS NULL) THEN 'bad_timestamp'
            WHEN len(list_filter(numbers, lambda number:
                     NOT regexp_full_match(number, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))) > 0
                 THEN 'bad_number' END AS reason
FROM file_lines
WHERE loads
