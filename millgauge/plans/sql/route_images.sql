SELECT image_id, verdict || '/original' AS folder,
       strftime(tested_at, '%Y%m%d_%H%M%S_') || printf('%06x.', image_id) || split_part(path, '.', -1)
           AS saved_filename,
       octet_length(content) AS size_bytes, md5(content) AS content_md5
FROM {{photos}} JOIN {{latest_results}} ON path = image_path
