SELECT * FROM {{results}}
QUALIFY row_number() OVER (PARTITION BY image_path ORDER BY tested_at DESC, result_id DESC) = 1
