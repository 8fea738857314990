-- Why each response failed, or the headline of what it reported.
SELECT
    response_id,
    city,
    state,
    reason,
    if(reason IS NULL, coalesce(doc ->> '$.current.time', ''), NULL) AS time_text,
    temperature_f,
    humidity,
    weather_code,
    if(reason IS NULL, json_array_length(doc, '$.hourly.time')::INT, NULL) AS hourly_points
FROM {{checked_responses}} LEFT JOIN {{current_events}} USING (response_id, city, state)
