-- Forecast accuracy per state and hour, among the events that the messages leave.
SELECT
    state,
    hour,
    count(*) AS pair_count,
    round(sum(error) / count(*)) / 100 AS avg_temp_error_f,
    max(error) / 100 AS max_temp_error_f,
    round(10000 * count_if(forecast_summary = actual_summary) / count(*)) / 100
        AS condition_accuracy_pct
FROM (
    SELECT
        f.city,
        f.state,
        f.recorded_at,
        date_trunc('hour', f.forecast_hour) AS hour,
        abs(f.temperature_f * 100 - r.temperature_f * 100)::BIGINT AS error,
        f.forecast_summary,
        r.summary AS actual_summary
    FROM {{merged_forecasts}} f
    JOIN {{merged_readings}} r
        ON (r.city, r.state, date_trunc('hour', r.recorded_at))
         = (f.city, f.state, date_trunc('hour', f.forecast_hour))
)
GROUP BY ALL
