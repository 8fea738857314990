-- The next-hour forecast in each usable response.
SELECT
    response_id,
    now.event_id,
    now.city,
    now.state,
    now.recorded_at AS current_at,
    now.weather_code AS current_weather_code,
    now.summary AS current_summary,
    times[3] AS forecast_hour,
    code AS forecast_weather_code,
    coalesce(labels.summary, 'Unknown') AS forecast_summary,
    coalesce(try_cast(doc ->> '$.hourly.temperature_2m[1]' AS DOUBLE), 0) AS temperature_f,
    coalesce(try_cast(doc ->> '$.hourly.relative_humidity_2m[1]' AS BIGINT), 0) AS humidity,
    coalesce(try_cast(doc ->> '$.hourly.surface_pressure[1]' AS DOUBLE), 0) AS pressure_hpa,
    coalesce(try_cast(doc ->> '$.hourly.wind_speed_10m[1]' AS DOUBLE), 0) AS wind_speed_mph,
    coalesce(try_cast(doc ->> '$.hourly.precipitation[1]' AS DOUBLE), 0) AS precipitation_inch,
    if(
        code = now.weather_code,
        'Expect conditions to continue',
        format('Expect weather to change - {} to {}', current_summary, forecast_summary)
    ) AS message,
    fetched_at AS recorded_at
FROM (
    SELECT *, coalesce(try_cast(doc ->> '$.hourly.weather_code[1]' AS BIGINT), 0) AS code
    FROM {{usable_responses}}
    WHERE times[2] IS NOT NULL AND times[3] IS NOT NULL
)
JOIN {{current_events}} now USING (response_id)
LEFT JOIN weather_codes labels ON labels.weather_code = code
