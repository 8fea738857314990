-- The hourly trends as the text of their CSV records.
SELECT
    city,
    state,
    strftime(recorded_at, '%Y-%m-%d %H:00:00') AS "timestamp",
    printf('%.2f', round(sum(temperature_f * 100)::DOUBLE / count(*))::BIGINT / 100) AS avg_temp,
    printf('%.2f', max(temperature_f)) AS max_temp,
    printf('%.2f', min(temperature_f)) AS min_temp,
    printf('%.2f', round(round(coalesce(stddev_samp(temperature_f * 100), 0), 9)) / 100)
        AS temp_variance,
    count(*)::VARCHAR AS sample_count
FROM {{last_day_readings}}
GROUP BY ALL
