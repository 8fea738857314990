-- The days whose temperature summary the messages change.
SELECT
    city,
    state,
    recorded_at::DATE::TIMESTAMP AS day,
    CASE WHEN count(was) = 0 THEN 'added' WHEN count(now) = 0 THEN 'removed' ELSE 'changed' END
        AS change,
    count(was) AS readings_before,
    count(now) AS readings,
    avg(now) AS avg_temp,
    max(now)::DOUBLE AS max_temp,
    min(now)::DOUBLE AS min_temp
FROM (
    SELECT city, state, recorded_at, temperature_f AS was FROM current_weather
    UNION ALL BY NAME
    SELECT city, state, recorded_at, temperature_f AS now FROM {{consumed_readings}}
)
GROUP BY city, state, day
HAVING [count(was), sum(was), max(was), min(was)]
    IS DISTINCT FROM [count(now), sum(now), max(now), min(now)]
