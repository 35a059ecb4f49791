SELECT reading_id, company_id, upload_id, sensor_id, torque_nm, machine_failure
FROM sensor_readings JOIN upload_requests USING (upload_id)
WHERE company_id IS NOT NULL
QUALIFY rank() OVER (PARTITION BY company_id ORDER BY created_at DESC, upload_id DESC) = 1
