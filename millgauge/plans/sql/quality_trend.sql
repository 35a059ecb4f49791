SELECT sensor_id, ts::DATE AS trend_date, count(*) AS readings,
       count(*) FILTER (machine_failure IN (0, 1)) AS labelled,
       count(*) FILTER (machine_failure = 1) AS failures,
       avg(machine_failure) FILTER (machine_failure IN (0, 1)) AS failure_rate,
       avg(air_temp_k) FILTER (isfinite(air_temp_k)) AS avg_air_temp_k,
       avg(process_temp_k) FILTER (isfinite(process_temp_k)) AS avg_process_temp_k,
       avg(speed_rpm) AS avg_speed_rpm,
       avg(torque_nm) FILTER (isfinite(torque_nm)) AS avg_torque_nm,
       avg(tool_wear_min) AS avg_tool_wear_min
FROM {{timed_readings}}
WHERE ts IS NOT NULL
GROUP BY ALL
