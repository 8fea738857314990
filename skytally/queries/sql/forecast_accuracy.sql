-- Forecast accuracy per location.
SELECT
    city,
    state,
    count(*) AS total_forecasts,
    round(sum(error) / count(*)) / 100 AS avg_temp_error_f,
    max(error) / 100 AS max_temp_error_f,
    round(10000 * count_if(forecast_summary = actual_summary) / count(*)) / 100
        AS condition_accuracy_pct
FROM {{forecast_pairs}}
WHERE recorded_at >= TIMESTAMP '2024-02-08 06:00:00'
GROUP BY ALL
