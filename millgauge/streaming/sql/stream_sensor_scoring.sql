WITH margins AS (
    SELECT feed.message_id, feed.sensor_id, feed.ts, model_id, target, count(number)::INT AS inputs_found,
           any_value(intercept) + coalesce(sum(weight * (number - center) / spread), 0) AS margin
    FROM (SELECT DISTINCT message_id, sensor_id, ts, terms.* FROM sensor_feed, {{serving_terms}} terms) feed
    LEFT JOIN {{message_fields}} fields ON fields.message_id = feed.message_id AND feature_key = feed_key
    GROUP BY ALL
)
SELECT message_id, sensor_id, ts, model_id, inputs_found,
       if(inputs_found > 0, 1 / (1 + exp(-margin)), NULL) AS failure_score,
       if(inputs_found > 0, margin >= 0, NULL) AS predicted_failure,
       if(inputs_found > 0, [mode FOR mode IN ['twf', 'hdf', 'pwf', 'osf', 'rnf'] IF list_contains(alarms, mode)], NULL)
           AS predicted_modes
FROM margins
JOIN (SELECT message_id, list(target) FILTER (margin >= 0) AS alarms FROM margins GROUP BY ALL) USING (message_id)
WHERE target = 'machine_failure'
