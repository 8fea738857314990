-- The featured state's readings by state, city and condition.
SELECT
    CASE WHEN city IS NULL THEN 'state' WHEN summary IS NULL THEN 'city' ELSE 'condition' END
        AS level,
    state,
    city,
    summary,
    count(*) AS occurrence_count,
    avg(temperature_f) AS avg_temp_during
FROM {{last_month_readings}}
WHERE state = 'CA'
GROUP BY state, ROLLUP (city, summary)
