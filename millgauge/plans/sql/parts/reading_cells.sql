-- One row per reading and measure. "given" is null for NaN, and "x" also for infinities.
SELECT reading_id, upload_id, sensor_id, machine_failure, place, measure,
       if(isnan(raw), NULL, raw) AS given, if(isfinite(raw), raw, NULL) AS x
FROM (
    SELECT *, [air_temp_k, process_temp_k, speed_rpm, torque_nm, tool_wear_min,
               vibration_mm_s, pressure_bar, humidity_pct, current_a][place + 1] AS raw
    FROM sensor_readings, {{measures}}
)
