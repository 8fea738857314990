-- The events in the messages that decode, with zero values for missing fields.
SELECT
    topic,
    msg_partition,
    msg_offset,
    coalesce(doc ->> 'event_id', '') AS event_id,
    coalesce(doc ->> 'city', '') AS city,
    coalesce(doc ->> 'state', '') AS state,
    coalesce(try_cast(doc ->> 'temperature_f' AS DOUBLE), 0) AS temperature_f,
    coalesce(try_cast(doc ->> 'humidity' AS BIGINT), 0) AS humidity,
    coalesce(try_cast(doc ->> 'pressure_hpa' AS DOUBLE), 0) AS pressure_hpa,
    coalesce(try_cast(doc ->> 'wind_speed_mph' AS DOUBLE), 0) AS wind_speed_mph,
    coalesce(try_cast(doc ->> 'precipitation_inch' AS DOUBLE), 0) AS precipitation_inch,
    if(reading, coalesce(try_cast(doc ->> 'weather_code' AS BIGINT), 0), NULL) AS weather_code,
    if(reading, coalesce(doc ->> 'summary', ''), NULL) AS summary,
    if(forecast, times[1], NULL) AS current_at,
    if(forecast, coalesce(try_cast(doc ->> 'current_weather_code' AS BIGINT), 0), NULL)
        AS current_weather_code,
    if(forecast, coalesce(doc ->> 'current_summary', ''), NULL) AS current_summary,
    if(forecast, times[2], NULL) AS forecast_hour,
    if(forecast, coalesce(try_cast(doc ->> 'forecast_weather_code' AS BIGINT), 0), NULL)
        AS forecast_weather_code,
    if(forecast, coalesce(doc ->> 'forecast_summary', ''), NULL) AS forecast_summary,
    if(forecast, coalesce(doc ->> 'message', ''), NULL) AS message,
    times[3] AS recorded_at
FROM (
    SELECT
        *,
        topic = 'weather.current' AS reading,
        NOT reading AS forecast,
        list_transform(
            json_extract_string(doc, ['current_time', 'forecast_hour', 'recorded_at']),
            lambda text: try_cast(
                coalesce(regexp_extract(text, '^.{19}(\.\d{1,6})?'), '0001-01-01') AS TIMESTAMP
            )
        ) AS times
    FROM {{decodable_messages}}
)
