SELECT sensor_id, count(minutes) AS repairs, count(*) - count(minutes) AS incomplete_repairs,
       count(*) FILTER (minutes < 0) AS negative_repairs, coalesce(avg(minutes), 0) AS mttr_minutes
FROM {{timed_repairs}}
GROUP BY sensor_id
