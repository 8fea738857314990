-- All readings with the first threshold of extreme weather that they pass, if any.
SELECT
    *,
    coalesce(
        if(temperature_f > 100, 'Extreme Heat', NULL),
        if(temperature_f < 0, 'Extreme Cold', NULL),
        if(wind_speed_mph > 40, 'High Winds', NULL),
        if(precipitation_inch > 1, 'Heavy Rain', NULL)
    ) AS event_type
FROM current_weather
