-- Daily means with their average over seven observed days.
SELECT
    city,
    state,
    day,
    round(mean)::BIGINT / 100 AS daily_avg_temp,
    round(round(avg(mean) OVER w, 9))::BIGINT / 100 AS moving_avg_7day
FROM (
    SELECT
        city, state, recorded_at::DATE::TIMESTAMP AS day,
        sum(temperature_f * 100)::DOUBLE / count(*) AS mean
    FROM {{last_month_readings}}
    GROUP BY ALL
)
WINDOW w AS (PARTITION BY city, state ORDER BY day ROWS 6 PRECEDING)
