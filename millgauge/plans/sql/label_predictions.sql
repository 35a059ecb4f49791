SELECT result_id, p_ok, 1 - p_ok AS defect_probability, verdict,
       CASE verdict WHEN 'ok' THEN '정상' WHEN 'defect' THEN '불량' END AS prediction,
       shown::DOUBLE AS probability, (shown::DECIMAL(9, 4) * 100)::DECIMAL(9, 2) || '%' AS probability_text
FROM image_scores LEFT JOIN {{results}} USING (result_id)
