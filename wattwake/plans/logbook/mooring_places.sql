-- uses: still_rows, mooring_cells
SELECT place[1] AS lat_cell, place[2] AS lon_cell, count(DISTINCT (lat, lon)) AS cells, count(*) AS row_count,
       count(DISTINCT vessel_id) AS vessels, min(ts) AS first_ts, max(ts) AS last_ts
FROM still_rows JOIN mooring_cells USING (lat, lon)
GROUP BY ALL
