-- Miles on WGS-84 for `legs` (vessel_id, seq, lat1, lon1, lat2, lon2), by Vincenty's plain iteration.
-- Legs with a missing or impossible latitude get no row.
WITH RECURSIVE ends AS (
    SELECT vessel_id, seq, 1 / 298.257223563::DOUBLE AS f,
           atan((1 - f) * tan(radians(lat1))) AS u1, atan((1 - f) * tan(radians(lat2))) AS u2,
           radians(lon2 - lon1) AS east
    FROM legs
    WHERE abs(lat1) <= 90 AND abs(lat2) <= 90
), solved AS (
    SELECT *, 0 AS pass, east AS turn, 1::DOUBLE AS moved, 0::DOUBLE AS arc, 0::DOUBLE AS c2, 0::DOUBLE AS mid
    FROM ends
    UNION ALL
    SELECT vessel_id, seq, f, u1, u2, east, pass + 1, next_turn, abs(next_turn - turn), sigma, cos2, cos_mid
    FROM (
        SELECT *, east + (1 - c) * f * sin_alpha
                  * (sigma + c * sin(sigma) * (cos_mid + c * cos(sigma) * (2 * cos_mid ^ 2 - 1))) AS next_turn
        FROM (
            SELECT *, 1 - sin_alpha ^ 2 AS cos2,
                   CASE WHEN cos2 > 0 THEN cos(sigma) - 2 * sin(u1) * sin(u2) / cos2 ELSE 0 END AS cos_mid,
                   f / 16 * cos2 * (4 + f * (4 - 3 * cos2)) AS c
            FROM (
                SELECT *, sqrt((cos(u2) * sin(turn)) ^ 2
                               + (cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(turn)) ^ 2) AS chord,
                       atan2(chord, sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(turn)) AS sigma,
                       CASE WHEN chord > 0 THEN cos(u1) * cos(u2) * sin(turn) / chord ELSE 0 END AS sin_alpha
                FROM solved
                WHERE moved > 1e-15 AND pass < 100
            )
        )
    )
), series AS (
    SELECT *, c2 * f * (2 - f) / (1 - f) ^ 2 AS uu,
           1 + uu / 16384 * (4096 + uu * (-768 + uu * (320 - 175 * uu))) AS a,
           uu / 1024 * (256 + uu * (-128 + uu * (74 - 47 * uu))) AS b
    FROM solved
    QUALIFY pass = max(pass) OVER (PARTITION BY vessel_id, seq)
)
SELECT vessel_id, seq,
       6378137 * (1 - f) / 1852 * a * (arc - b * sin(arc) * (mid + b / 4 * (
           cos(arc) * (2 * mid ^ 2 - 1) - b / 6 * mid * (4 * sin(arc) ^ 2 - 3) * (4 * mid ^ 2 - 3)))) AS nm
FROM series
