SELECT sensor_id, TIMESTAMP '2025-07-01 00:00:00' AS metric_time, coalesce(avg(torque), 0) AS avg_value,
       count(*) FILTER (predicted_failure) AS alarm_count, 5.5::DOUBLE * count(*) FILTER (predicted_failure) AS q_cost,
       count(passed) AS prod_count, coalesce(avg(passed::INT), 0) AS first_time_pass_rate,
       coalesce(avg(automated::INT), 0) AS automation_rate, coalesce(avg(minutes), 0) AS mttr_minutes,
       180::DOUBLE AS mtbf_minutes
FROM (
    SELECT sensor_id FROM sensor_feed
    UNION ALL BY NAME SELECT sensor_id, number AS torque FROM {{message_fields}} WHERE feature_key = 'Torque [Nm]'
    UNION ALL BY NAME SELECT sensor_id, predicted_failure FROM sensor_predictions
    UNION ALL BY NAME SELECT sensor_id, anomaly_detected IS false AS passed, is_automated IS true AS automated
                      FROM production_log
    UNION ALL BY NAME SELECT sensor_id, minutes FROM {{timed_repairs}}
)
WHERE sensor_id IS NOT NULL
GROUP BY sensor_id
