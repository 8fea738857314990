-- Every forecast with every reading of its location and hour; the error is in hundredths.
SELECT
    f.city,
    f.state,
    f.recorded_at,
    date_trunc('hour', f.forecast_hour) AS hour,
    abs(f.temperature_f * 100 - r.temperature_f * 100)::BIGINT AS error,
    f.forecast_summary,
    r.summary AS actual_summary
FROM forecast_comparison f
JOIN current_weather r
    ON (r.city, r.state, date_trunc('hour', r.recorded_at))
     = (f.city, f.state, date_trunc('hour', f.forecast_hour))
