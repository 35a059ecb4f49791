SELECT sensor_id, measure, round(quantile_cont(x, 0.05), 6) AS min_value, round(quantile_cont(x, 0.95), 6) AS max_value
FROM {{reading_cells}}
WHERE sensor_id IS NOT NULL AND x IS NOT NULL
GROUP BY ALL
