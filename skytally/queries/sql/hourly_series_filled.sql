-- Hourly means, with up to three empty hours filled in along a straight line.
SELECT *, false AS filled FROM {{hourly_means}}
UNION ALL
SELECT city, state, hour + to_hours(step), avg_temp + rise * step / hours, 0, true
FROM (
    SELECT *, unnest(range(1, hours)) AS step
    FROM (
        SELECT
            *,
            lead(avg_temp) OVER w - avg_temp AS rise,
            date_diff('hour', hour, lead(hour) OVER w) AS hours
        FROM {{hourly_means}}
        WINDOW w AS (PARTITION BY city, state ORDER BY hour)
    )
    WHERE hours <= 4
)
