-- The messages that cannot be stored, with their reason but without its details.
SELECT DISTINCT
    topic,
    msg_partition,
    msg_offset,
    CASE
        WHEN topic NOT IN ('weather.current', 'weather.forecast_comparison') THEN 'unknown_topic'
        WHEN event_id IS NULL THEN 'undecodable'
        ELSE 'constraint'
    END AS reason,
    decode(msg_key) AS raw_key,
    decode(msg_value) AS raw_value
FROM topic_messages
ANTI JOIN {{accepted_events}} USING (topic, msg_partition, msg_offset)
LEFT JOIN {{decoded_events}} USING (topic, msg_partition, msg_offset)
