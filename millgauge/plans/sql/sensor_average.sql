SELECT upload_id, count(*) AS messages, count(number) AS torque_values, coalesce(avg(number), 0) AS avg_value
FROM (SELECT DISTINCT message_id, upload_id FROM sensor_feed)
LEFT JOIN (SELECT message_id, number FROM {{message_fields}} WHERE feature_key = 'Torque [Nm]') USING (message_id)
GROUP BY upload_id
