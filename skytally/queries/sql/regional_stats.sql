-- Rounded statistics and the commonest condition per region.
SELECT
    region,
    count(DISTINCT (city, state)) AS locations,
    round(sum(temperature_f * 100)::DOUBLE / count(*))::BIGINT / 100 AS avg_temp,
    max(temperature_f)::DOUBLE AS max_temp,
    min(temperature_f)::DOUBLE AS min_temp,
    round(sum(humidity * 100)::DOUBLE / count(*))::BIGINT / 100 AS avg_humidity,
    round(sum(wind_speed_mph * 100)::DOUBLE / count(*))::BIGINT / 100 AS avg_wind_speed,
    first(summary ORDER BY frequency DESC, summary) AS most_common_weather
FROM (
    SELECT *, count(*) OVER (PARTITION BY region, summary) AS frequency
    FROM {{last_day_readings}} JOIN state_regions USING (state)
)
GROUP BY ALL
