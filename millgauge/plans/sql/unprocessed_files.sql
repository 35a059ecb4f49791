SELECT image_id, path, modified_at, (SELECT count(*) FROM image_scores WHERE image_path = path) AS failed_attempts
FROM {{photos}}
WHERE starts_with(path, 'input/') AND path NOT IN (SELECT image_path FROM {{results}})
