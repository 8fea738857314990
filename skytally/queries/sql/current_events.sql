-- The reading in each usable response.
SELECT
    response_id,
    format('evt-{}-{}-{}', fetched_ns, city, state) AS event_id,
    city,
    state,
    coalesce(try_cast(doc ->> '$.current.temperature_2m' AS DOUBLE), 0) AS temperature_f,
    coalesce(try_cast(doc ->> '$.current.relative_humidity_2m' AS BIGINT), 0) AS humidity,
    coalesce(try_cast(doc ->> '$.current.surface_pressure' AS DOUBLE), 0) AS pressure_hpa,
    coalesce(try_cast(doc ->> '$.current.wind_speed_10m' AS DOUBLE), 0) AS wind_speed_mph,
    coalesce(try_cast(doc ->> '$.current.precipitation' AS DOUBLE), 0) AS precipitation_inch,
    code AS weather_code,
    coalesce(summary, 'Unknown') AS summary,
    coalesce(times[1], fetched_at) AS recorded_at
FROM (
    SELECT *, coalesce(try_cast(doc ->> '$.current.weather_code' AS BIGINT), 0) AS code
    FROM {{usable_responses}}
)
LEFT JOIN weather_codes ON weather_code = code
