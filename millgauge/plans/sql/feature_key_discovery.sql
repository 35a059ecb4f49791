SELECT sensor_id, feature_key, count(*) AS messages, count(number) AS numeric_messages,
       min(ts) AS first_seen, max(ts) AS last_seen
FROM {{message_fields}}
GROUP BY ALL
