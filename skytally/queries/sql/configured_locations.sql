-- The entries of all valid configurations.
SELECT
    run_id,
    (number - 1)::INT AS position,
    coalesce(entry ->> 'city', '') AS city,
    coalesce(entry ->> 'state', '') AS state,
    if(minutes > 0, minutes, 30) AS interval_minutes
FROM (
    SELECT
        run_id,
        try_cast(doc ->> 'update_interval_minutes' AS BIGINT) AS minutes,
        unnest(json_extract(doc, '$.cities[*]')) AS entry,
        generate_subscripts(json_extract(doc, '$.cities[*]'), 1) AS number
    FROM {{checked_configs}}
    WHERE sound
)
