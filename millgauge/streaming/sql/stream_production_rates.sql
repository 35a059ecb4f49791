SELECT sensor_id, count(*) AS prod_count, count(*) FILTER (NOT anomaly_detected) / count(*) AS first_time_pass_rate,
       count(*) FILTER (is_automated) / count(*) AS automation_rate, max(ts) AS last_ts
FROM production_log
GROUP BY sensor_id
