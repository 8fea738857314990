-- The readings table after all messages.
SELECT * EXCLUDE (action, messages) FROM {{upserted_readings}}
UNION ALL BY NAME
SELECT * EXCLUDE (id)
FROM current_weather ANTI JOIN {{merged_readings}} USING (event_id)
