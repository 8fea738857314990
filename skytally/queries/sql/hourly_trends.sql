-- Temperature statistics per location and hour.
SELECT
    city,
    state,
    date_trunc('hour', recorded_at) AS hour,
    avg(temperature_f) AS avg_temp,
    max(temperature_f)::DOUBLE AS max_temp,
    min(temperature_f)::DOUBLE AS min_temp,
    stddev_samp(temperature_f) AS temp_variance,
    count(*) AS sample_count
FROM {{last_day_readings}}
GROUP BY ALL
