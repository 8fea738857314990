-- Counts and temperature sums, in hundredths, of this week and last week per location.
SELECT
    city,
    state,
    count(*) FILTER (this_week) AS n1,
    count(*) FILTER (NOT this_week) AS n0,
    sum(hundredths) FILTER (this_week) AS s1,
    sum(hundredths) FILTER (NOT this_week) AS s0,
    s1 * n0 - s0 * n1 AS gain
FROM (
    SELECT *, (temperature_f * 100)::BIGINT AS hundredths, recorded_at >= '2024-02-12' AS this_week
    FROM current_weather
    WHERE recorded_at >= '2024-02-05'
)
GROUP BY city, state
HAVING n1 > 0 AND n0 > 0
