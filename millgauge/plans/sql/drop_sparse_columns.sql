SELECT unit_id,
       coalesce(list(column_name ORDER BY column_name) FILTER (kept), []) AS column_names,
       coalesce(list(given ORDER BY column_name) FILTER (kept), []) AS column_values
FROM (SELECT *, avg((given IS NULL)::INT) OVER (PARTITION BY column_name) <= 0.5 AS kept FROM {{station_cells}})
GROUP BY unit_id
