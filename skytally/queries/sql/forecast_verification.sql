-- Errors of all measures against the nearest reading.
WITH matched AS (
    SELECT
        f.city,
        f.state,
        (f.temperature_f - r.temperature_f)::DECIMAL(12, 3) AS temperature_f,
        (f.humidity - r.humidity)::DECIMAL(12, 3) AS humidity,
        (f.pressure_hpa - r.pressure_hpa)::DECIMAL(12, 3) AS pressure_hpa,
        (f.wind_speed_mph - r.wind_speed_mph)::DECIMAL(12, 3) AS wind_speed_mph,
        (f.precipitation_inch - r.precipitation_inch)::DECIMAL(12, 3) AS precipitation_inch
    FROM forecast_comparison f
    JOIN current_weather r USING (city, state)
    WHERE abs(epoch_us(r.recorded_at) - epoch_us(f.forecast_hour)) <= 30 * 60000000
    QUALIFY 1 = row_number() OVER (
        PARTITION BY f.id
        ORDER BY abs(epoch_us(r.recorded_at) - epoch_us(f.forecast_hour)), r.recorded_at, r.event_id
    )
)
SELECT
    city,
    state,
    measure,
    count(*) AS forecasts,
    avg(miss) AS bias,
    avg(abs(miss)) AS mae,
    sqrt(avg(miss::DOUBLE * miss::DOUBLE)) AS rmse
FROM (UNPIVOT matched ON COLUMNS(* EXCLUDE (city, state)) INTO NAME measure VALUE miss)
GROUP BY ALL
