-- Rounded monthly statistics per location, with the change from the month before.
SELECT
    city,
    state,
    month,
    round(s / n)::BIGINT / 100 AS avg_temp,
    high / 100 AS max_temp,
    low / 100 AS min_temp,
    round(round(spread, 9)) / 100 AS variability,
    round((s * lag(n) OVER w - lag(s) OVER w * n) / (n * lag(n) OVER w))::BIGINT / 100
        AS change_from_prev_month
FROM (
    SELECT
        city, state, date_trunc('month', recorded_at)::TIMESTAMP AS month,
        count(*) AS n, sum(t) AS s, max(t) AS high, min(t) AS low, stddev_samp(t) AS spread
    FROM (SELECT *, (temperature_f * 100)::BIGINT AS t FROM current_weather)
    WHERE recorded_at >= TIMESTAMP '2023-08-15 06:00:00'
    GROUP BY ALL
)
WINDOW w AS (PARTITION BY city, state ORDER BY month)
