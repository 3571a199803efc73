-- uses: efficiency_rows
SELECT vessel_id, count(*) AS data_points, exp(regr_intercept(ln(watts), ln(knots))) AS coefficient,
       regr_slope(ln(watts), ln(knots)) AS exponent,
       CASE WHEN min(watts) < max(watts) THEN regr_r2(ln(watts), ln(knots)) END AS r_squared,
       coefficient * 5 ^ exponent AS watts_at_5_knots
FROM efficiency_rows
WHERE knots >= 0.5
GROUP BY vessel_id
HAVING count(*) >= 10 AND count(DISTINCT knots) >= 2
