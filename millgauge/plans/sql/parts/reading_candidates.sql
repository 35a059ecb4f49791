SELECT a.reading_id, a.upload_id, a.machine_failure,
       a.place * 100 + b.place * 10 + unnest([0, 1, 2]) AS candidate,
       a.measure || unnest(['_x_', '_div_', '_minus_']) || b.measure AS feature_name,
       unnest([a.x * b.x, a.x / nullif(b.x + 1e-6, 0), a.x - b.x]) AS x
FROM {{reading_cells}} a JOIN {{reading_cells}} b ON a.reading_id = b.reading_id AND a.place < b.place
