SELECT reading_id, upload_id,
       (count(*) FILTER (given < min_value OR given > max_value) > 0)::INT AS is_manual_outlier,
       coalesce(list(measure ORDER BY place) FILTER (given < min_value OR given > max_value), []) AS violated_measures
FROM {{reading_cells}} LEFT JOIN {{manual_bounds}} USING (upload_id, measure)
GROUP BY reading_id, upload_id
