-- Readings more than three deviations from their location's preceding week.
SELECT
    event_id,
    city,
    state,
    recorded_at,
    temperature_f::DOUBLE AS temperature_f,
    count(*) OVER w AS baseline_count,
    avg(temperature_f) OVER w AS baseline_avg,
    stddev_samp(temperature_f) OVER w AS baseline_stddev,
    (temperature_f - baseline_avg) / baseline_stddev AS z_score
FROM current_weather
WINDOW w AS (
    PARTITION BY city, state ORDER BY recorded_at
    RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
)
QUALIFY baseline_count >= 20
    AND min(temperature_f) OVER w < max(temperature_f) OVER w
    AND round(abs(z_score), 11) > 3
