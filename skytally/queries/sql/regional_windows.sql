-- Rounded statistics per region for the 24 hours from every clock hour.
SELECT
    region,
    window_start,
    window_start + INTERVAL 24 HOUR AS window_end,
    count(*) AS readings,
    round(sum(temperature_f * 100)::DOUBLE / count(*))::BIGINT / 100 AS avg_temp,
    max(temperature_f)::DOUBLE AS max_temp,
    min(temperature_f)::DOUBLE AS min_temp,
    round(sum(humidity * 100)::DOUBLE / count(*))::BIGINT / 100 AS avg_humidity,
    round(sum(wind_speed_mph * 100)::DOUBLE / count(*))::BIGINT / 100 AS avg_wind_speed
FROM (
    SELECT *, date_trunc('hour', recorded_at) - to_hours(unnest(range(24))) AS window_start
    FROM current_weather JOIN state_regions USING (state)
)
GROUP BY ALL
