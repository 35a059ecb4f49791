SELECT reading_id, sensor_id, ts, row_number() OVER (PARTITION BY sensor_id ORDER BY ts, reading_id) - 1 AS time_order
FROM {{timed_readings}}
WHERE ts IS NOT NULL
