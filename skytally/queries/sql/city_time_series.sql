-- The featured location's readings of the last week.
SELECT
    recorded_at,
    temperature_f::DOUBLE AS temperature_f,
    humidity,
    wind_speed_mph::DOUBLE AS wind_speed_mph,
    precipitation_inch::DOUBLE AS precipitation_inch,
    summary
FROM current_weather
WHERE city = 'Quillaby Bay' AND state = 'CA' AND recorded_at >= TIMESTAMP '2024-02-08 06:00:00'
