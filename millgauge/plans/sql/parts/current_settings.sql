SELECT * FROM dataset_settings
QUALIFY row_number() OVER (PARTITION BY file_key, kind ORDER BY saved_at DESC, setting_id DESC) = 1
