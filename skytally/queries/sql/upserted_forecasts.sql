-- The stored forecasts that the messages insert or update.
SELECT
    m.* EXCLUDE (messages) REPLACE (
        if(s.id IS NULL, m.event_id, s.event_id) AS event_id,
        if(s.id IS NULL, m.created_at, s.created_at) AS created_at
    ),
    if(s.id IS NULL, 'inserted', 'updated') AS action,
    m.messages
FROM {{merged_forecasts}} m
LEFT JOIN forecast_comparison s USING (city, state, current_at, forecast_hour)
