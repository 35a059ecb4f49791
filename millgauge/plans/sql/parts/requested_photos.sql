SELECT image_id, upload_id, path, label_type,
       coalesce(label_type = 'binary' AND list_contains(
           [entry.label = 'defect' AND starts_with(path, entry.folder || '/') FOR entry IN folder_labels], true
       ), false) AS is_defect
FROM {{photos}} JOIN upload_requests USING (upload_id)
WHERE file_type = 'image'
