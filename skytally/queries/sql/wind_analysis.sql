-- Wind statistics and class per location.
SELECT
    city,
    state,
    round(s / readings)::BIGINT / 100 AS avg_wind_speed,
    high::DOUBLE AS max_wind_speed,
    low::DOUBLE AS min_wind_speed,
    CASE
        WHEN s >= 2500 * readings THEN 'Windy'
        WHEN s >= 1500 * readings THEN 'Breezy'
        WHEN s >= 500 * readings THEN 'Moderate'
        ELSE 'Calm'
    END AS wind_classification,
    readings
FROM (
    SELECT
        city, state, count(*) AS readings, sum(wind_speed_mph * 100)::BIGINT AS s,
        max(wind_speed_mph) AS high, min(wind_speed_mph) AS low
    FROM current_weather
    WHERE recorded_at >= TIMESTAMP '2024-02-08 06:00:00'
    GROUP BY ALL
)
