SELECT (row_number() OVER (ORDER BY tested_at DESC, result_id DESC))::INT AS recency,
       result_id, image_path, tested_at, verdict, p_ok
FROM {{results}}
QUALIFY recency <= 10
