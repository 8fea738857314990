-- The ten best and ten worst locations by mean error.
SELECT city, state, round(mean) / 100 AS avg_error_f, forecast_count, performance
FROM (
    SELECT
        city, state, sum(error) / count(*) AS mean, count(*) AS forecast_count,
        unnest(['🎯 Best', '❌ Worst']) AS performance, unnest([1, -1]) AS direction
    FROM {{forecast_pairs}}
    WHERE recorded_at >= TIMESTAMP '2024-02-08 06:00:00'
    GROUP BY city, state
)
WHERE forecast_count >= 5
QUALIFY row_number() OVER (PARTITION BY performance ORDER BY direction * mean, city, state) <= 10
