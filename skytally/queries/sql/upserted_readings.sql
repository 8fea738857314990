-- The stored readings that the messages insert or update.
SELECT
    m.* EXCLUDE (messages) REPLACE (
        if(s.id IS NULL, m.city, s.city) AS city,
        if(s.id IS NULL, m.state, s.state) AS state,
        if(s.id IS NULL, m.created_at, s.created_at) AS created_at
    ),
    if(s.id IS NULL, 'inserted', 'updated') AS action,
    m.messages
FROM {{merged_readings}} m
LEFT JOIN current_weather s USING (event_id)
