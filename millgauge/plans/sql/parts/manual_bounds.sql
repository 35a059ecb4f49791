SELECT upload_id, measure, min_value, max_value
FROM upload_requests
JOIN (SELECT file_key, unnest(bounds, recursive := true) FROM {{current_settings}} WHERE kind = 'limits')
    USING (file_key)
WHERE isfinite(min_value) AND isfinite(max_value) AND min_value < max_value
