-- The decoded events that meet every constraint, in their stored types.
SELECT * REPLACE (
    left(event_id, 255) AS event_id,
    left(city, 100) AS city,
    left(state, 2) AS state,
    left(summary, 100) AS summary,
    left(current_summary, 100) AS current_summary,
    left(forecast_summary, 100) AS forecast_summary,
    left(message, 255) AS message,
    try_cast(temperature_f::VARCHAR AS DECIMAL(5, 2)) AS temperature_f,
    try_cast(humidity AS INT) AS humidity,
    try_cast(pressure_hpa::VARCHAR AS DECIMAL(7, 2)) AS pressure_hpa,
    try_cast(wind_speed_mph::VARCHAR AS DECIMAL(6, 2)) AS wind_speed_mph,
    try_cast(precipitation_inch::VARCHAR AS DECIMAL(6, 3)) AS precipitation_inch,
    try_cast(weather_code AS INT) AS weather_code,
    try_cast(current_weather_code AS INT) AS current_weather_code,
    try_cast(forecast_weather_code AS INT) AS forecast_weather_code
)
FROM {{decoded_events}}
WHERE humidity BETWEEN 0 AND 100
    AND abs(temperature_f) < 999.995
    AND abs(pressure_hpa) < 99999.995
    AND abs(wind_speed_mph) < 9999.995
    AND abs(precipitation_inch) < 999.9995
    AND least(weather_code, current_weather_code, forecast_weather_code) >= -2147483648
    AND greatest(weather_code, current_weather_code, forecast_weather_code) <= 2147483647
    AND length(rtrim(state, ' ')) <= 2
    AND greatest(length(rtrim(city, ' ')), length(rtrim(summary, ' '))) <= 100
    AND coalesce(length(rtrim(current_summary, ' ')), 0) <= 100
    AND coalesce(length(rtrim(forecast_summary, ' ')), 0) <= 100
    AND greatest(length(rtrim(event_id, ' ')), length(rtrim(message, ' '))) <= 255
