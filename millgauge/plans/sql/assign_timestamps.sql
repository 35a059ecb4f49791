SELECT reading_id, upload_id,
       TIMESTAMP '2025-05-20 09:00:00'
           + to_minutes(3 * (row_number() OVER (PARTITION BY upload_id ORDER BY reading_id) - 1)) AS ts
FROM sensor_readings
WHERE upload_id NOT IN (SELECT upload_id FROM {{timed_readings}} timed WHERE timed.ts IS NOT NULL)
