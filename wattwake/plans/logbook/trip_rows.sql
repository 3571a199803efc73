-- uses: metered_rows
-- The moving rows, numbered by trip.
WITH moving AS (
    SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY vessel_id ORDER BY seq) > INTERVAL 300 SECOND, true) AS departs
    FROM metered_rows
    WHERE ts IS NOT NULL AND knots BETWEEN 0.5 AND 12
)
SELECT *, count(*) FILTER (departs) OVER (PARTITION BY vessel_id ORDER BY seq) AS trip_no
FROM moving
