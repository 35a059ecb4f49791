WITH kept AS (
    SELECT *, avg(x) OVER (PARTITION BY upload_id, measure) AS upload_mean
    FROM {{reading_cells}}
    QUALIFY avg((x IS NULL)::INT) OVER (PARTITION BY upload_id, measure) <= 0.5
), gaps AS (
    SELECT * FROM kept WHERE x IS NULL
), distances AS (
    SELECT a.reading_id, b.reading_id AS donor_id, round(sqrt(avg((a.x - b.x) ** 2)), 6) AS distance
    FROM kept a JOIN kept b USING (upload_id, measure)
    WHERE a.reading_id IN (SELECT reading_id FROM gaps) AND a.x IS NOT NULL AND b.x IS NOT NULL
    GROUP BY ALL
), nearest AS (
    SELECT gaps.reading_id, gaps.measure, donor.x AS donated
    FROM gaps JOIN distances USING (reading_id)
    JOIN kept donor ON donor.reading_id = donor_id AND donor.measure = gaps.measure AND donor.x IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY gaps.reading_id, gaps.measure ORDER BY distance, donor_id) <= 5
)
SELECT reading_id, measure, upload_id,
       coalesce(avg(donated), any_value(upload_mean)) AS filled_value, count(donated)::INT AS donor_count
FROM gaps LEFT JOIN nearest USING (reading_id, measure)
GROUP BY ALL
