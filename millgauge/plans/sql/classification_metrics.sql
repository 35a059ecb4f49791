SELECT model_id,
       count(*) FILTER (score >= 0.5 AND failed) AS tp, count(*) FILTER (score >= 0.5 AND NOT failed) AS fp,
       count(*) FILTER (score < 0.5 AND failed) AS fn, count(*) FILTER (score < 0.5 AND NOT failed) AS tn,
       (tp + tn) / count(*) AS accuracy, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score,
       avg(-ln(greatest(if(failed, score, 1 - score), 1e-15))) AS log_loss
FROM {{failure_cases}}
GROUP BY model_id
