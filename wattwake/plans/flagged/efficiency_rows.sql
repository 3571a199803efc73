-- uses: track_rows
-- The rows in which the engine drives the boat.
SELECT *, watts / knots AS efficiency, (ceil(knots) - 1)::INTEGER AS bin_no
FROM track_rows
WHERE voltage BETWEEN 45 AND 70 AND current_a >= -300 AND current_a < -0.5 AND watts <= 11000
  AND knots > 0 AND knots <= 12
