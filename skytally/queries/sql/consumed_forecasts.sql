-- The forecasts table after all messages.
SELECT * EXCLUDE (action, messages) FROM {{upserted_forecasts}}
UNION ALL BY NAME
SELECT * EXCLUDE (id)
FROM forecast_comparison
ANTI JOIN {{merged_forecasts}} USING (city, state, current_at, forecast_hour)
