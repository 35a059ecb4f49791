SELECT feed.message_id, feed.sensor_id, feed.ts,
       max(number) FILTER (feature_key = 'Air temperature [K]') AS air_temp_k,
       max(number) FILTER (feature_key = 'Process temperature [K]') AS process_temp_k,
       max(number) FILTER (feature_key = 'Rotational speed [rpm]') AS speed_rpm,
       max(number) FILTER (feature_key = 'Torque [Nm]') AS torque_nm,
       max(number) FILTER (feature_key = 'Tool wear [min]') AS tool_wear_min,
       max(number) FILTER (feature_key = 'Vibration [mm/s]') AS vibration_mm_s,
       max(number) FILTER (feature_key = 'Pressure [bar]') AS pressure_bar,
       max(number) FILTER (feature_key = 'Humidity [%]') AS humidity_pct,
       max(number) FILTER (feature_key = 'Motor current [A]') AS current_a,
       max(text) FILTER (feature_key = 'fw.version') AS firmware
FROM sensor_feed feed LEFT JOIN {{message_fields}} USING (message_id)
GROUP BY ALL
