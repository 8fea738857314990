-- The status of every configured or stored location.
SELECT
    city,
    state,
    count(DISTINCT configured_by) AS runs_configured,
    count(DISTINCT resolved_by) AS runs_resolved,
    count(recorded_at) AS readings,
    max(recorded_at) AS last_recorded_at,
    CASE
        WHEN runs_configured = 0 THEN 'unlisted'
        WHEN last_recorded_at >= TIMESTAMP '2024-02-14 06:00:00' THEN 'live'
        WHEN readings > 0 THEN 'stale'
        WHEN runs_resolved = 0 THEN 'unresolved'
        ELSE 'no_data'
    END AS status
FROM (
    SELECT city, state, run_id AS configured_by FROM {{configured_locations}}
    UNION ALL BY NAME
    SELECT city, state, run_id AS resolved_by FROM {{resolved_locations}}
    UNION ALL BY NAME
    SELECT city, state, recorded_at FROM current_weather
)
GROUP BY city, state
