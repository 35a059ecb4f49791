SELECT upload_id, count(ts) AS timed_rows, min(ts) AS first_ts, max(ts) AS last_ts,
       (epoch_us(max(ts)) - epoch_us(min(ts))) // 60000000 AS span_minutes
FROM {{timed_readings}}
GROUP BY upload_id
