SELECT upload_id, (row_number() OVER (PARTITION BY upload_id ORDER BY item_id))::INT AS preview_no,
       file_type, file_key, item_id, item_name, torque_nm, label
FROM upload_requests JOIN (
    SELECT upload_id, 'sensor_csv' AS file_type, reading_id AS item_id, product_id AS item_name, torque_nm,
           CASE machine_failure WHEN 1 THEN 'failure' WHEN 0 THEN 'ok' END AS label
    FROM sensor_readings
    UNION ALL SELECT upload_id, 'image', image_id, path, NULL, if(is_defect, 'defect', 'ok') FROM {{requested_photos}}
) USING (upload_id, file_type)
QUALIFY preview_no <= 5
