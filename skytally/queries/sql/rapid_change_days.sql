-- Rapid rises and falls per location and day.
SELECT
    city,
    state,
    recorded_at::DATE::TIMESTAMP AS day,
    count(*) FILTER (rate > 0) AS rises,
    count(*) FILTER (rate < 0) AS falls,
    round(max(abs(rate))) / 100 AS fastest_rate
FROM {{all_steps}}
WHERE abs(rate) >= 200
GROUP BY ALL
