-- Runs in which no location resolved.
SELECT
    run_id,
    started_at,
    CASE
        WHEN NOT sound THEN 'invalid_config'
        WHEN json_array_length(doc, '$.cities') > 0 THEN 'nothing_resolved'
        ELSE 'no_locations'
    END AS reason
FROM {{checked_configs}} ANTI JOIN {{resolved_locations}} USING (run_id)
