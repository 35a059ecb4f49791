SELECT sensor_id, measure, min_value, max_value, count(given) AS checked,
       count(*) FILTER (given < min_value) AS too_low, count(*) FILTER (given > max_value) AS too_high,
       count(*) FILTER (given NOT BETWEEN min_value AND max_value AND machine_failure = 1) AS failed_violations
FROM {{reading_cells}} JOIN {{machine_limits}} USING (sensor_id, measure)
GROUP BY ALL
