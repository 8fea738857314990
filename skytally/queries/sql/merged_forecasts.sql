-- What the messages make of an empty forecasts table.
SELECT
    first(event_id) OVER w AS event_id,
    city, state,
    current_at, current_weather_code, current_summary,
    forecast_hour, forecast_weather_code, forecast_summary,
    temperature_f, humidity, pressure_hpa, wind_speed_mph, precipitation_inch,
    message, recorded_at,
    first(msg_timestamp) OVER w AS created_at,
    row_number() OVER w AS messages
FROM {{accepted_events}}
JOIN (SELECT DISTINCT topic, msg_partition, msg_offset, msg_timestamp FROM topic_messages)
    USING (topic, msg_partition, msg_offset)
WHERE topic = 'weather.forecast_comparison'
WINDOW w AS (PARTITION BY city, state, current_at, forecast_hour ORDER BY msg_partition, msg_offset)
QUALIFY lead(msg_offset) OVER w IS NULL
