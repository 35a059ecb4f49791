SELECT model_id, count(*) AS cases, avg((predicted - measured) ** 2) AS mse, sqrt(mse) AS rmse,
       avg(abs(predicted - measured)) AS mae, 1 - mse / nullif(var_pop(measured), 0) AS r2,
       if(count(log_error) = count(*), sqrt(avg(log_error ** 2)), NULL) AS rmsle
FROM (
    SELECT model_id, predicted_torque_nm AS predicted, torque_nm AS measured,
           CASE WHEN least(predicted, measured) > -1 THEN ln(1 + predicted) - ln(1 + measured) END AS log_error
    FROM sensor_predictions JOIN sensor_readings USING (reading_id)
    WHERE model_id IS NOT NULL AND isfinite(predicted_torque_nm) AND isfinite(torque_nm)
)
GROUP BY model_id
