SELECT image_id, upload_id, result_id, model_id, tested_at,
       verdict = 'defect' AS is_defect, 1 - p_ok AS defect_probability
FROM {{results}} JOIN image_files ON path = image_path
QUALIFY row_number() OVER (PARTITION BY image_id ORDER BY tested_at, result_id) = 1
