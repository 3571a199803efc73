-- uses: still_rows
-- Each occupied cell with the least cell of its place.
WITH RECURSIVE occupied AS (
    SELECT lat, lon FROM still_rows GROUP BY ALL HAVING count(*) >= 3
), reached AS (
    SELECT lat, lon, lat AS far_lat, lon AS far_lon FROM occupied
    UNION
    SELECT r.lat, r.lon, o.lat, o.lon
    FROM reached r
    JOIN occupied o ON o.lat BETWEEN far_lat - 1 AND far_lat + 1 AND abs(o.lon - far_lon) IN (0, 1, 359999)
)
SELECT lat, lon, min([far_lat, far_lon]) AS place FROM reached GROUP BY ALL
