WITH profiles AS (
    SELECT column_name, count(DISTINCT x) AS distinct_values, coalesce(bool_and(x = floor(x)), true) AS all_whole
    FROM (
        SELECT column_name, x FROM {{station_cells}}
        UNION ALL SELECT 'final_offset', if(isfinite(final_offset), final_offset, NULL) FROM station_measurements
    )
    GROUP BY column_name
    UNION ALL SELECT 'line_name', count(DISTINCT line_name), NULL FROM station_measurements
    UNION ALL SELECT 'grade', count(DISTINCT grade), NULL FROM station_measurements
)
SELECT *,
       CASE WHEN distinct_values = 0 THEN 'unknown' WHEN all_whole IS NOT false THEN 'classification'
            ELSE 'regression' END AS router_task,
       if(all_whole IS NULL OR (all_whole AND distinct_values <= 20), 'classification', 'regression') AS trainer_task
FROM profiles
