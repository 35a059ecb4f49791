WITH cells AS (
    SELECT * FROM {{reading_cells}} WHERE measure NOT ILIKE '%id%'
), collinear AS (
    SELECT a.place FROM cells a JOIN cells b ON a.reading_id = b.reading_id AND b.place < a.place
    GROUP BY a.place, b.place
    HAVING isfinite(corr(a.x, b.x)) AND abs(corr(a.x, b.x)) > 0.95
), scaled AS (
    SELECT *, if(min(x) OVER own = max(x) OVER own, x - x, (x - avg(x) OVER own) / stddev_pop(x) OVER own) AS z
    FROM cells ANTI JOIN collinear USING (place)
    WINDOW own AS (PARTITION BY measure)
)
SELECT reading_id, list(measure ORDER BY place) AS feature_names, list(z ORDER BY place) AS features, machine_failure
FROM scaled
GROUP BY ALL
