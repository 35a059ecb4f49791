SELECT *, scores[-1] AS p_ok,
       if(if(len(scores) = 1, scores[1] >= 0.5, scores[2] > scores[1]), 'ok', 'defect') AS verdict,
       round(scores[-1]::VARCHAR::DECIMAL(38, 30), 4) AS shown
FROM image_scores
WHERE len(scores) > 0
