WITH per_photo AS (
    SELECT modified_at::DATE AS arrival_date, count(result_id) AS tries,
           count(result_id) FILTER (coalesce(len(scores), 0) = 0) AS failures,
           min(greatest(epoch_us(tested_at) - epoch_us(modified_at), 0) / 1e6) FILTER (len(scores) > 0) AS delay
    FROM {{photos}} LEFT JOIN image_scores ON image_path = path
    WHERE starts_with(path, 'input/')
    GROUP BY path, modified_at
)
SELECT arrival_date, count(*) AS images, sum(tries)::BIGINT AS attempts, sum(failures)::BIGINT AS failed_attempts,
       failed_attempts / nullif(attempts, 0) AS error_rate, error_rate <= 0.01 AS error_target_met,
       count(delay) AS scored_images, count(*) FILTER (delay <= 5) AS on_time_images, avg(delay) AS mean_delay_seconds
FROM per_photo
GROUP BY arrival_date
