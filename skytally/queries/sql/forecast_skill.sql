-- The forecasts' error against that of expecting no change.
SELECT
    f.state,
    f.forecast_hour::DATE::TIMESTAMP AS day,
    count(*) AS forecasts,
    avg(abs(f.temperature_f - a.avg_temp)) AS forecast_mae,
    avg(abs(b.avg_temp - a.avg_temp)) AS baseline_mae,
    forecast_mae / nullif(baseline_mae, 0) AS error_ratio
FROM forecast_comparison f
JOIN {{hourly_means}} a
    ON (a.city, a.state, a.hour) = (f.city, f.state, date_trunc('hour', f.forecast_hour))
JOIN {{hourly_means}} b
    ON (b.city, b.state, b.hour) = (f.city, f.state, date_trunc('hour', f.current_at))
GROUP BY 1, 2
