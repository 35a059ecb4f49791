WITH scaled AS (
    SELECT *, min(x) OVER own = max(x) OVER own AS stuck,
           round(if(stuck, x - x, (x - avg(x) OVER own) / stddev_pop(x) OVER own), 9) AS z
    FROM {{reading_cells}}
    WINDOW own AS (PARTITION BY upload_id, measure)
)
SELECT reading_id, upload_id, z[1] AS air_temp_k, z[2] AS process_temp_k, z[3] AS speed_rpm, z[4] AS torque_nm,
       z[5] AS tool_wear_min, z[6] AS vibration_mm_s, z[7] AS pressure_bar, z[8] AS humidity_pct, z[9] AS current_a,
       machine_failure
FROM (SELECT reading_id, upload_id, machine_failure, list(z ORDER BY place) AS z FROM scaled GROUP BY ALL)
