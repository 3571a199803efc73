-- The monitor list with the two codes that the standing service adds.
WITH added (service_class, path, code) AS (
    VALUES ('com.example.battery', '/Dc/0/Temperature', 'temperature'), ('com.example.gps', '/Course', 'course')
)
SELECT * FROM added
UNION ALL
SELECT service_class, path, code FROM main.monitor_list ANTI JOIN added USING (service_class, path)
