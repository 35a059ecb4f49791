SELECT result_id, strftime(tested_at, '%Y-%m-%d %H:%M:%S') AS logged_at, split_part(image_path, '/', -1) AS filename,
       if(verdict = 'ok', '정상', '불량') AS prediction, shown::DOUBLE AS probability, writer,
       CASE WHEN writer = 'batch' THEN strftime(tested_at, '%Y%m%d_%H%M%S_') || md5(result_id::VARCHAR)[1:6]
           || regexp_extract(filename, '\.[^.]*$') END AS saved_filename
FROM {{results}}
