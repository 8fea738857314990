-- The distinct extreme observations among the accepted readings.
SELECT DISTINCT
    city,
    state,
    recorded_at,
    coalesce(
        if(temperature_f > 100, 'Extreme Heat', NULL),
        if(temperature_f < 0, 'Extreme Cold', NULL),
        if(wind_speed_mph > 40, 'High Winds', NULL),
        if(precipitation_inch > 1, 'Heavy Rain', NULL)
    ) AS event_type
FROM {{accepted_events}}
WHERE topic = 'weather.current' AND event_type IS NOT NULL
