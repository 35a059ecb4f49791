SELECT upload_id, company_id, count(prediction_id) AS predictions,
       count(*) FILTER (predicted_failure) AS alarm_count, 5.5::DOUBLE * count(*) FILTER (predicted_failure) AS q_cost
FROM upload_requests LEFT JOIN sensor_predictions USING (upload_id)
WHERE file_type = 'sensor_csv'
GROUP BY upload_id, company_id
