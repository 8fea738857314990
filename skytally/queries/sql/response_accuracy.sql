-- Forecast accuracy per location in the tables that the responses alone would fill.
WITH storable AS (
    SELECT * REPLACE (
        left(event_id, 255) AS event_id,
        left(city, 100) AS city,
        left(state, 2) AS state,
        try_cast(temperature_f::VARCHAR AS DECIMAL(5, 2)) AS temperature_f
    )
    FROM (FROM {{current_events}} UNION ALL BY NAME FROM {{forecast_events}})
    JOIN (SELECT DISTINCT response_id, fetched_ns FROM weather_responses) USING (response_id)
    WHERE humidity BETWEEN 0 AND 100
        AND abs(temperature_f) < 999.995
        AND abs(pressure_hpa) < 99999.995
        AND abs(wind_speed_mph) < 9999.995
        AND abs(precipitation_inch) < 999.9995
        AND least(weather_code, current_weather_code, forecast_weather_code) >= -2147483648
        AND greatest(weather_code, current_weather_code, forecast_weather_code) <= 2147483647
        AND length(rtrim(state, ' ')) <= 2
        AND length(rtrim(city, ' ')) <= 100
        AND length(rtrim(event_id, ' ')) <= 255
),
readings AS (
    SELECT * REPLACE (first(city) OVER w AS city, first(state) OVER w AS state)
    FROM storable
    WHERE forecast_hour IS NULL
    WINDOW w AS (PARTITION BY event_id ORDER BY fetched_ns, response_id)
    QUALIFY lead(response_id) OVER w IS NULL
),
forecasts AS (
    SELECT DISTINCT ON (city, state, current_at, forecast_hour) *
    FROM storable
    WHERE forecast_hour IS NOT NULL
    ORDER BY fetched_ns DESC, response_id DESC
),
pairs AS (
    SELECT
        f.city,
        f.state,
        f.recorded_at,
        date_trunc('hour', f.forecast_hour) AS hour,
        abs(f.temperature_f * 100 - r.temperature_f * 100)::BIGINT AS error,
        f.forecast_summary,
        r.summary AS actual_summary
    FROM forecasts f
    JOIN readings r
        ON (r.city, r.state, date_trunc('hour', r.recorded_at))
         = (f.city, f.state, date_trunc('hour', f.forecast_hour))
)
SELECT
    city,
    state,
    count(*) AS total_forecasts,
    round(sum(error) / count(*)) / 100 AS avg_temp_error_f,
    max(error) / 100 AS max_temp_error_f,
    round(10000 * count_if(forecast_summary = actual_summary) / count(*)) / 100
        AS condition_accuracy_pct
FROM pairs
WHERE recorded_at >= TIMESTAMP '2024-02-08 06:00:00'
GROUP BY ALL
HAVING total_forecasts >= 3
