WITH scalers AS (
    SELECT sensor_id, place, heading AS feature_key, avg(x) AS center, if(min(x) = max(x), 1, stddev_pop(x)) AS spread
    FROM {{reading_cells}} JOIN {{measures}} USING (place)
    GROUP BY ALL
), scaled AS (
    SELECT message_id, sensor_id, list(round((number - center) / spread, 9) ORDER BY place) AS z
    FROM (SELECT DISTINCT message_id, sensor_id FROM sensor_feed) JOIN scalers USING (sensor_id)
    LEFT JOIN {{message_fields}} USING (message_id, sensor_id, feature_key)
    GROUP BY ALL
)
SELECT message_id, sensor_id, z[1] AS air_temp_k, z[2] AS process_temp_k, z[3] AS speed_rpm, z[4] AS torque_nm,
       z[5] AS tool_wear_min
FROM scaled
