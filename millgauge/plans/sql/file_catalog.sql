SELECT source_table, path, if(contains(path, '/'), split_part(path, '/', 1), NULL) AS folder,
       split_part(path, '/', -1) AS file_name,
       CASE WHEN path ILIKE '%.csv' THEN 'csv' WHEN regexp_matches(lower(path), '\.(jpg|jpeg|png)$') THEN 'image'
            ELSE 'other' END AS kind,
       size_bytes, modified_at
FROM (
    SELECT 'csv_files' AS source_table, path, strlen(content) AS size_bytes, modified_at FROM csv_files
    UNION ALL SELECT 'image_files', path, octet_length(content), modified_at FROM image_files
)
WHERE path NOT LIKE '%/'
