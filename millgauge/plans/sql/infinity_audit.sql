SELECT sensor_id, count(DISTINCT reading_id) AS row_count,
       count(*) FILTER (given = 'inf'::DOUBLE) AS positive_cells,
       count(*) FILTER (given = '-inf'::DOUBLE) AS negative_cells,
       count(DISTINCT reading_id) FILTER (isinf(given)) AS affected_rows
FROM {{reading_cells}}
GROUP BY sensor_id
