-- The mean temperature per location and clock hour, over all readings.
SELECT
    city,
    state,
    date_trunc('hour', recorded_at) AS hour,
    sum(temperature_f * 100)::DOUBLE / (100 * count(*)) AS avg_temp,
    count(*) AS sample_count
FROM current_weather
GROUP BY ALL
