-- Rounded statistics per state.
SELECT
    state,
    count(DISTINCT city) AS cities_tracked,
    round(sum(temperature_f * 100)::DOUBLE / count(*))::BIGINT / 100 AS avg_temp,
    max(temperature_f)::DOUBLE AS max_temp,
    min(temperature_f)::DOUBLE AS min_temp,
    (max(temperature_f) - min(temperature_f))::DOUBLE AS temp_range,
    round(sum(humidity * 100)::DOUBLE / count(*))::BIGINT / 100 AS avg_humidity,
    round(sum(wind_speed_mph * 100)::DOUBLE / count(*))::BIGINT / 100 AS avg_wind_speed
FROM {{last_day_readings}}
GROUP BY ALL
