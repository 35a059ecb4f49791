SELECT model_id, count(*) FILTER (failed) AS positives, count(*) FILTER (NOT failed) AS negatives,
       (sum(mean_rank) FILTER (failed) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc_score
FROM (
    SELECT *, rank() OVER (PARTITION BY model_id ORDER BY score)
              + (count(*) OVER (PARTITION BY model_id, score) - 1) / 2 AS mean_rank
    FROM {{failure_cases}}
)
GROUP BY model_id
