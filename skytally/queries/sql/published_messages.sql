-- The messages for resolved locations, without the spelling of their JSON value.
SELECT
    topic, concat(city, ',', state) AS msg_key, event_id, recorded_at,
    temperature_f, humidity, pressure_hpa, wind_speed_mph, precipitation_inch,
    summary, forecast_hour, message
FROM (
    SELECT 'weather.current' AS topic, * FROM {{current_events}}
    UNION ALL BY NAME
    SELECT 'weather.forecast_comparison' AS topic, * FROM {{forecast_events}}
)
WHERE response_id IN (
    SELECT response_id
    FROM weather_responses SEMI JOIN {{resolved_locations}} USING (run_id, city, state)
)
