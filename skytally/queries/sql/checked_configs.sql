-- Each run's configuration, and whether all of its known fields have their types.
SELECT
    run_id,
    started_at,
    doc,
    coalesce(json_type(doc) = 'OBJECT', false) AND NOT EXISTS (
        FROM json_tree(doc)
        WHERE type != 'NULL' AND NOT CASE
            WHEN fullkey SIMILAR TO '\$\.update_interval_minutes'
                THEN type LIKE '%INT' AND try_cast(value AS BIGINT) IS NOT NULL
            WHEN fullkey SIMILAR TO '\$\.cities' THEN type = 'ARRAY'
            WHEN fullkey SIMILAR TO '\$\.cities\[\d+\]' THEN type = 'OBJECT'
            WHEN fullkey SIMILAR TO '\$\.cities\[\d+\]\.(city|state)' THEN type = 'VARCHAR'
            ELSE true
        END
    ) AS sound
FROM (SELECT *, try_cast(config AS JSON) AS doc FROM producer_runs)
