SELECT tested_at::DATE AS trend_date, count(*) AS inspected, count(*) FILTER (verdict = 'defect') AS defects,
       defects / inspected AS defect_rate
FROM {{latest_results}}
GROUP BY trend_date
