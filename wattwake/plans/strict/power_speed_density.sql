-- uses: strict_rows
WITH cells AS (
    SELECT floor(knots / 0.25)::INTEGER AS speed_cell, floor(watts / 250)::INTEGER AS power_cell,
           count(*) AS points, count(DISTINCT vessel_id) AS vessels
    FROM strict_rows
    WHERE knots >= -0.5 AND watts >= 0
    GROUP BY ALL
)
SELECT *, points / sum(points) OVER (PARTITION BY speed_cell) AS share_of_speed
FROM cells
