SELECT *, CASE
    WHEN regexp_full_match(trim(time_text, ' '), '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
        THEN try_cast(trim(time_text, ' ') AS TIMESTAMP)
    WHEN regexp_full_match(trim(time_text, ' '), '\d{4}/\d\d/\d\d \d\d:\d\d')
        THEN try_strptime(trim(time_text, ' '), '%Y/%m/%d %H:%M')
    END AS ts
FROM sensor_readings
