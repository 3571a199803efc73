-- The names in the first line of every file.
SELECT *,
       list_transform(
           regexp_extract_all(
               regexp_replace(string_split_regex(content, '\r?\n')[1], '^\x{FEFF}', '') || ',',
               '("(?:[^"]|"")*"[^,]*|[^,]*),', 1),
           lambda name: regexp_replace(name, '^"([^"]*)"([^"]*)$', '\1\2')) AS names,
       NOT contains(file_path, '/') AND ends_with(file_path, '.csv') AS is_candidate,
       list_filter(['timestamp', 'soc', 'voltage', 'current', 'gps_lat', 'gps_lon', 'gps_speed'],
                   lambda name: NOT list_contains(names, name)) AS absent,
       is_candidate AND content IS NOT NULL AND len(absent) = 0 AS loads
FROM log_files
