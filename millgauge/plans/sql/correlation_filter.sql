WITH labels AS (
    UNPIVOT (SELECT reading_id, machine_failure, twf, hdf, pwf, osf, rnf FROM sensor_readings)
    ON COLUMNS(* EXCLUDE reading_id) INTO NAME target VALUE y
), correlations AS (
    SELECT feature_name, target, abs(corr(x, y) FILTER (isfinite(x))) AS r
    FROM {{reading_candidates}} LEFT JOIN labels USING (reading_id)
    GROUP BY ALL
)
SELECT feature_name, coalesce(max(r) FILTER (isfinite(r)), 0) AS score, score >= 0.2 AS kept
FROM correlations
GROUP BY feature_name
