SELECT * FROM (VALUES
    (0, 'air_temp_k', 'Air temperature [K]'),
    (1, 'process_temp_k', 'Process temperature [K]'),
    (2, 'speed_rpm', 'Rotational speed [rpm]'),
    (3, 'torque_nm', 'Torque [Nm]'),
    (4, 'tool_wear_min', 'Tool wear [min]'),
    (5, 'vibration_mm_s', 'Vibration [mm/s]'),
    (6, 'pressure_bar', 'Pressure [bar]'),
    (7, 'humidity_pct', 'Humidity [%]'),
    (8, 'current_a', 'Motor current [A]')
) AS measures(place, measure, heading)
