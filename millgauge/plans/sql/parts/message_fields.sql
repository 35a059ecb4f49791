SELECT message_id, upload_id, sensor_id, ts, field.key AS feature_key,
       if(field.type = 'VARCHAR', field.value ->> '$', NULL) AS text,
       CASE WHEN field.type IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              OR (field.type = 'VARCHAR' AND regexp_full_match(field.value ->> '$', '-?[0-9]+(\.[0-9]+)?'))
            THEN (field.value ->> '$')::DOUBLE END AS number
FROM (SELECT DISTINCT * FROM sensor_feed),
     json_each(if(json_valid(features) AND trim(features) LIKE '{%', features, '{}')) AS field
QUALIFY row_number() OVER (PARTITION BY message_id, field.key ORDER BY field.id DESC) = 1
