WITH kept AS (
    SELECT * FROM {{station_cells}} QUALIFY avg((x IS NULL)::INT) OVER (PARTITION BY column_name) <= 0.5
), candidates AS (
    SELECT a.final_offset, a.column_name || b.column_name || unnest(['0', '1', '2']) AS candidate,
           a.column_name || unnest(['_x_', '_div_', '_minus_']) || b.column_name AS feature_name,
           unnest([a.x * b.x, a.x / nullif(b.x + 1e-6, 0), a.x - b.x]) AS x
    FROM kept a JOIN kept b ON a.unit_id = b.unit_id AND a.column_name < b.column_name
), scores AS (
    SELECT candidate, feature_name, round(abs(corr(x, final_offset)), 9) AS score
    FROM candidates
    WHERE isfinite(x) AND isfinite(final_offset)
    GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY score DESC, candidate))::INT AS feature_rank, feature_name, score
FROM scores
WHERE isfinite(score) AND score >= 0.2
QUALIFY feature_rank <= 20
