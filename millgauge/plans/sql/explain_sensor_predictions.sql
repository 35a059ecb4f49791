WITH terms AS (
    SELECT *, coalesce(x, center) AS used, avg(coalesce(x, center)) OVER (PARTITION BY measure) AS background,
           weight * (used - background) / spread AS attribution
    FROM {{reading_cells}} JOIN {{serving_terms}} USING (measure)
    WHERE target = 'machine_failure'
)
SELECT reading_id, model_id, ts, intercept + sum(weight * (background - center) / spread) AS base_value,
       sum(if(measure = 'air_temp_k', attribution, 0)) AS air_temp_k,
       sum(if(measure = 'process_temp_k', attribution, 0)) AS process_temp_k,
       sum(if(measure = 'speed_rpm', attribution, 0)) AS speed_rpm,
       sum(if(measure = 'torque_nm', attribution, 0)) AS torque_nm,
       sum(if(measure = 'tool_wear_min', attribution, 0)) AS tool_wear_min,
       intercept + sum(weight * (used - center) / spread) AS margin
FROM terms JOIN (SELECT reading_id, ts FROM {{timed_readings}}) USING (reading_id)
GROUP BY reading_id, model_id, ts, intercept
