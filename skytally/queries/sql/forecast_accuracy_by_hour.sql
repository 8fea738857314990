-- The temperature error by hour of day.
SELECT
    hour(hour)::INT AS hour_of_day,
    count(*) AS forecast_count,
    round(sum(error) / count(*)) / 100 AS avg_error_f,
    round(round(stddev_samp(error), 9)) / 100 AS error_stddev
FROM {{forecast_pairs}}
WHERE recorded_at >= TIMESTAMP '2024-02-01 06:00:00'
GROUP BY ALL
