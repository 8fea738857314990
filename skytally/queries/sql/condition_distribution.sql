-- Each condition's count and share per location.
SELECT
    city,
    state,
    summary,
    count(*) AS occurrence_count,
    round(10000 * count(*) / any_value(of_location)) / 100 AS percentage,
    avg(temperature_f) AS avg_temp_during,
    avg(humidity) AS avg_humidity
FROM (
    SELECT *, count(*) OVER (PARTITION BY city, state) AS of_location
    FROM {{last_month_readings}}
)
GROUP BY ALL
