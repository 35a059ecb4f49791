WITH spans AS (
    SELECT DISTINCT sensor_id, epoch_us(failure_timestamp) AS failed, epoch_us(resolved_timestamp) AS resolved
    FROM repair_log
    WHERE sensor_id IS NOT NULL AND failure_timestamp <= resolved_timestamp
), starts AS (
    SELECT DISTINCT sensor_id, failed FROM spans a
    WHERE NOT EXISTS (FROM spans b WHERE b.sensor_id = a.sensor_id AND b.failed < a.failed AND b.resolved >= a.failed)
), outages AS (
    SELECT starts.sensor_id, starts.failed, max(resolved) AS resolved
    FROM spans ASOF JOIN starts ON spans.sensor_id = starts.sensor_id AND spans.failed >= starts.failed
    GROUP BY ALL
)
SELECT sensor_id, count(*) AS outages, sum(resolved - failed) / 6e7 AS downtime_minutes,
       (max(resolved) - min(failed) - sum(resolved - failed)) / 6e7 / nullif(count(*) - 1, 0) AS mtbf_minutes
FROM outages
GROUP BY sensor_id
