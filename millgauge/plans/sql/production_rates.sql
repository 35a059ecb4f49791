SELECT sensor_id, date_trunc('hour', ts) AS hour_start, count(*) AS prod_count,
       count(*) FILTER (NOT anomaly_detected) / count(*) AS first_time_pass_rate,
       count(*) FILTER (is_automated) / count(*) AS automation_rate
FROM production_log
GROUP BY ALL
