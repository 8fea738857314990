-- What the messages make of an empty readings table.
SELECT
    event_id,
    first(city) OVER w AS city,
    first(state) OVER w AS state,
    temperature_f, humidity, pressure_hpa, wind_speed_mph, precipitation_inch,
    weather_code, summary, recorded_at,
    first(msg_timestamp) OVER w AS created_at,
    row_number() OVER w AS messages
FROM {{accepted_events}}
JOIN (SELECT DISTINCT topic, msg_partition, msg_offset, msg_timestamp FROM topic_messages)
    USING (topic, msg_partition, msg_offset)
WHERE topic = 'weather.current'
WINDOW w AS (PARTITION BY event_id ORDER BY msg_partition, msg_offset)
QUALIFY lead(msg_offset) OVER w IS NULL
