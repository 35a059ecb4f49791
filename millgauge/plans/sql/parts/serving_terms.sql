SELECT model_id, target, intercept, unnest(terms, recursive := true)
FROM (
    SELECT * FROM model_registry WHERE is_active
    QUALIFY row_number() OVER (PARTITION BY target ORDER BY created_at DESC, model_id DESC) = 1
)
