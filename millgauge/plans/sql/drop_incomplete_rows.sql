SELECT reading_id, upload_id,
       coalesce(list(measure ORDER BY place) FILTER (kept), []) AS measure_names,
       coalesce(list(given ORDER BY place) FILTER (kept), []) AS measure_values
FROM (SELECT *, avg((given IS NULL)::INT) OVER (PARTITION BY upload_id, measure) <= 0.5 AS kept FROM {{reading_cells}})
GROUP BY reading_id, upload_id
HAVING NOT bool_or(kept AND given IS NULL)
