-- The extreme readings of the last 30 days.
SELECT
    city,
    state,
    recorded_at,
    temperature_f::DOUBLE AS temperature_f,
    humidity,
    wind_speed_mph::DOUBLE AS wind_speed_mph,
    precipitation_inch::DOUBLE AS precipitation_inch,
    summary,
    event_type
FROM {{classified_readings}}
WHERE event_type IS NOT NULL AND recorded_at >= TIMESTAMP '2024-01-16 06:00:00'
