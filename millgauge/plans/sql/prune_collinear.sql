WITH correlations AS (
    SELECT a.column_name, b.column_name AS closest_column, round(abs(corr(a.x, b.x)), 9) AS max_correlation
    FROM {{station_cells}} a JOIN {{station_cells}} b ON a.unit_id = b.unit_id AND b.column_name < a.column_name
    GROUP BY ALL
), closest AS (
    SELECT * FROM correlations WHERE isfinite(max_correlation)
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY max_correlation DESC, closest_column) = 1
)
SELECT column_name, max_correlation, closest_column, coalesce(max_correlation > 0.95, false) AS dropped
FROM (SELECT DISTINCT column_name FROM {{station_cells}}) LEFT JOIN closest USING (column_name)
