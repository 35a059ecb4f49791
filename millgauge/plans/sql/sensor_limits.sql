SELECT upload_id, measure, if(min_value IS NULL, 'auto', 'manual') AS limit_source,
       coalesce(min_value, low) AS min_value, coalesce(max_value, high) AS max_value
FROM (
    SELECT upload_id, measure, quantile_cont(x, 0.05) AS low, quantile_cont(x, 0.95) AS high
    FROM {{reading_cells}}
    GROUP BY ALL
) LEFT JOIN {{manual_bounds}} USING (upload_id, measure)
