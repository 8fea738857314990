-- The hourly trends with no null deviation.
SELECT
    city, state, hour AS "timestamp", avg_temp, max_temp, min_temp,
    coalesce(temp_variance, 0) AS temp_variance, sample_count
FROM {{hourly_trends}}
