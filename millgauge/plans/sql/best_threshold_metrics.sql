WITH tried AS (
    SELECT model_id, threshold, count(*) AS cases,
           count(*) FILTER ((score >= threshold) = failed) / count(*) AS accuracy,
           2 * count(*) FILTER (score >= threshold AND failed)
               / (count(*) FILTER (score >= threshold) + count(*) FILTER (failed)) AS f1
    FROM {{failure_cases}} JOIN (SELECT DISTINCT model_id, score AS threshold FROM {{failure_cases}}) USING (model_id)
    GROUP BY ALL
)
SELECT model_id, max(cases) AS cases,
       max(accuracy) AS best_accuracy, arg_max(threshold, (accuracy, threshold)) AS accuracy_threshold,
       max(f1) AS best_f1, arg_max(threshold, (f1, threshold)) AS f1_threshold
FROM tried
GROUP BY model_id
