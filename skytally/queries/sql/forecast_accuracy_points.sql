-- The points of the accuracy chart.
SELECT
    city, state, concat(city, ', ', state) AS location,
    avg_temp_error_f, condition_accuracy_pct, total_forecasts
FROM {{reported_accuracy}}
