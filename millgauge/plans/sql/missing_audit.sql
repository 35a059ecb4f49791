WITH counts AS (
    SELECT column_name, count(*) AS row_count,
           count(*) FILTER (cell IS NULL OR (cell = 'nan' AND column_name NOT IN ('line_name', 'grade')))
               AS missing_cells
    FROM (SELECT COLUMNS(*)::VARCHAR FROM station_measurements)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT *, missing_cells / row_count AS missing_share,
       (sum(missing_cells) OVER ())::BIGINT AS total_missing_cells,
       100 * sum(missing_cells) OVER () / sum(row_count) OVER () AS total_missing_pct
FROM counts
