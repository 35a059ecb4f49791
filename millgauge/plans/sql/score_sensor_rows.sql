WITH margins AS (
    SELECT reading_id, upload_id, model_id, target,
           intercept + coalesce(sum(weight * (x - center) / spread), 0) AS margin
    FROM {{reading_cells}} JOIN {{serving_terms}} USING (measure)
    GROUP BY reading_id, upload_id, model_id, target, intercept
)
SELECT reading_id, upload_id, model_id, 1 / (1 + exp(-margin)) AS failure_score, margin >= 0 AS predicted_failure,
       [mode FOR mode IN ['twf', 'hdf', 'pwf', 'osf', 'rnf'] IF list_contains(alarms, mode)] AS predicted_modes
FROM margins
JOIN (SELECT reading_id, list(target) FILTER (margin >= 0) AS alarms FROM margins GROUP BY ALL) USING (reading_id)
WHERE target = 'machine_failure'
