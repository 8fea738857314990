-- Rounded pressure statistics per condition.
SELECT
    summary,
    count(*) AS occurrences,
    round(sum(p) / count(*))::BIGINT / 100 AS avg_pressure,
    round(round(stddev_samp(p), 9)) / 100 AS pressure_stddev,
    min(p) / 100 AS min_pressure,
    max(p) / 100 AS max_pressure
FROM (SELECT summary, (pressure_hpa * 100)::BIGINT AS p FROM {{last_month_readings}})
GROUP BY ALL
