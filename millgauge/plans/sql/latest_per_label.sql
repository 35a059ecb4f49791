SELECT verdict, (row_number() OVER (PARTITION BY verdict ORDER BY tested_at DESC, result_id DESC))::INT AS recency,
       image_id, path, tested_at
FROM {{latest_results}} JOIN image_files ON path = image_path
QUALIFY recency <= 5
