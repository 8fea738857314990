-- Configured entries without coordinates, with what went wrong in their first search.
SELECT DISTINCT ON (run_id, position)
    run_id, position, city, state, coalesce(reason, 'no_response') AS reason
FROM {{configured_locations}}
ANTI JOIN {{resolved_locations}} USING (run_id, position)
LEFT JOIN {{checked_geocodes}} USING (run_id, city)
ORDER BY geocode_id
