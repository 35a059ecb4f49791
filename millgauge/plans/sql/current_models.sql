SELECT model_id, company_id, process_type, target, version, run_id, created_at, accuracy, f1_score, auc_score,
       count(*) OVER (PARTITION BY company_id, process_type, target) AS active_versions
FROM model_registry
WHERE is_active
QUALIFY row_number() OVER (PARTITION BY company_id, process_type, target ORDER BY created_at DESC, model_id DESC) = 1
