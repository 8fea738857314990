-- The wet days of each location.
SELECT
    city,
    state,
    recorded_at::DATE::TIMESTAMP AS day,
    sum(precipitation_inch)::DOUBLE AS total_precip,
    avg(humidity) AS avg_humidity,
    count(*) FILTER (precipitation_inch > 0) AS rainy_readings,
    count(*) AS total_readings,
    round(10000 * rainy_readings / total_readings) / 100 AS rain_percentage
FROM {{last_month_readings}}
GROUP BY city, state, day
HAVING total_precip > 0
