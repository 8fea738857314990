-- Configured entries with the first candidate of their first usable answer.
SELECT DISTINCT ON (run_id, position)
    run_id,
    position,
    city,
    state,
    coalesce(try_cast(doc ->> '$.results[0].latitude' AS DOUBLE), 0) AS lat,
    coalesce(try_cast(doc ->> '$.results[0].longitude' AS DOUBLE), 0) AS lon
FROM {{configured_locations}} JOIN {{checked_geocodes}} USING (run_id, city)
WHERE reason IS NULL
ORDER BY geocode_id
