-- Temperature statistics and range per location and day.
SELECT
    city,
    state,
    recorded_at::DATE::TIMESTAMP AS day,
    avg(temperature_f) AS avg_temp,
    max(temperature_f)::DOUBLE AS max_temp,
    min(temperature_f)::DOUBLE AS min_temp,
    (max(temperature_f) - min(temperature_f))::DOUBLE AS daily_range,
    count(*) AS readings
FROM {{last_month_readings}}
GROUP BY ALL
