SELECT upload_id || '_P' || (row_number() OVER (PARTITION BY upload_id ORDER BY reading_id) - 1) AS product_id,
       coalesce(ts, TIMESTAMP '2025-07-01 00:00:00') AS ts, coalesce(sensor_id, 'S1') AS sensor_id,
       coalesce(machine_failure, 0) <> 0 AS anomaly_detected, true AS is_automated
FROM {{timed_readings}}
