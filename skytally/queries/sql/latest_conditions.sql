-- Each location's latest reading with the forecast then in force.
SELECT DISTINCT ON (r.city, r.state)
    r.city, r.state, r.event_id, r.recorded_at, r.temperature_f::DOUBLE AS temperature_f, r.summary,
    f.forecast_hour, f.temperature_f::DOUBLE AS forecast_temp, f.forecast_summary, f.message
FROM (
    SELECT DISTINCT ON (city, state) *
    FROM current_weather
    WHERE recorded_at <= TIMESTAMP '2024-02-15 06:00:00'
    ORDER BY recorded_at DESC, event_id DESC
) r
LEFT JOIN forecast_comparison f
    ON f.city = r.city AND f.state = r.state
    AND f.current_at <= r.recorded_at AND f.forecast_hour > r.recorded_at
ORDER BY f.current_at DESC, f.forecast_hour
