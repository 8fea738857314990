-- Readings without a forecast and forecasts without a reading, per location.
SELECT
    city,
    state,
    count(*) FILTER (side = 'reading') AS readings,
    count(*) FILTER (side = 'forecast') AS forecasts,
    count(*) FILTER (side = 'lone reading') AS readings_without_forecast,
    count(*) FILTER (side = 'lone forecast') AS forecasts_without_reading
FROM (
    SELECT city, state, 'reading' AS side FROM current_weather
    UNION ALL
    SELECT city, state, 'forecast' FROM forecast_comparison
    UNION ALL
    SELECT city, state, 'lone reading'
    FROM current_weather ANTI JOIN forecast_comparison USING (event_id, city, state)
    UNION ALL
    SELECT city, state, 'lone forecast'
    FROM forecast_comparison ANTI JOIN current_weather USING (event_id, city, state)
)
GROUP BY ALL
