-- What becomes of the messages of each topic and partition.
WITH inserts AS (
    (
        SELECT DISTINCT ON (event_id) topic, msg_partition, msg_offset
        FROM {{accepted_events}} ANTI JOIN current_weather USING (event_id)
        WHERE topic = 'weather.current'
        ORDER BY msg_partition, msg_offset
    )
    UNION ALL
    (
        SELECT DISTINCT ON (city, state, current_at, forecast_hour) topic, msg_partition, msg_offset
        FROM {{accepted_events}}
        ANTI JOIN forecast_comparison USING (city, state, current_at, forecast_hour)
        WHERE topic = 'weather.forecast_comparison'
        ORDER BY msg_partition, msg_offset
    )
)
SELECT
    topic,
    msg_partition,
    count(*) AS deliveries,
    count(DISTINCT m.msg_offset) AS messages,
    messages - count(DISTINCT a.msg_offset) AS rejected,
    count(DISTINCT i.msg_offset) AS inserted,
    messages - rejected - inserted AS updated,
    min(m.msg_offset) AS first_offset,
    max(m.msg_offset) AS last_offset
FROM topic_messages m
LEFT JOIN {{accepted_events}} a USING (topic, msg_partition, msg_offset)
LEFT JOIN inserts i USING (topic, msg_partition, msg_offset)
GROUP BY topic, msg_partition
