SELECT message_id, measure, sensor_id, ts, number AS observed, min_value, max_value,
       if(number < min_value, 'low', 'high') AS side
FROM {{message_fields}} JOIN {{measures}} ON feature_key = heading
JOIN {{machine_limits}} USING (sensor_id, measure)
WHERE number NOT BETWEEN min_value AND max_value
