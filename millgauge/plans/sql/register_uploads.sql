WITH checked AS (
    SELECT *, coalesce(binary_target_column, '') <> '' AS flag,
           coalesce(len(multilabel_target_columns), 0) > 0 AS modes,
           CASE WHEN file_type NOT IN ('sensor_csv', 'image') THEN 'bad_file_type'
                WHEN label_type NOT IN ('binary', 'bbox', 'mask') THEN 'bad_label_type'
                ELSE 'registered' END AS status
    FROM upload_requests
)
SELECT upload_id, company_id, file_key, status,
       if(status = 'registered', file_type = 'image' OR flag OR modes, NULL) AS has_target,
       CASE WHEN status <> 'registered' OR file_type = 'image' THEN NULL
            WHEN flag AND modes THEN 'binary_and_multi_label'
            WHEN flag THEN 'binary_classification'
            WHEN modes THEN 'multi_label' END AS task_type
FROM checked
