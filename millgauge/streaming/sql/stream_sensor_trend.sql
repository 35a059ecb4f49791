SELECT sensor_id, time_bucket(INTERVAL 10 MINUTE, ts) AS period_start, feature_key, count(*) AS value_count,
       avg(number) AS avg_value, min(number) AS min_value, max(number) AS max_value
FROM {{message_fields}}
WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND number IS NOT NULL
GROUP BY ALL
