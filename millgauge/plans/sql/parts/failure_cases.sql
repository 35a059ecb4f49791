SELECT model_id, failure_score AS score, machine_failure = 1 AS failed
FROM sensor_predictions JOIN sensor_readings USING (reading_id)
WHERE model_id IS NOT NULL AND isfinite(failure_score) AND machine_failure IN (0, 1)
