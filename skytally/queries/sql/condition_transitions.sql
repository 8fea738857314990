-- Successions of conditions that a location saw at least twice.
SELECT
    city,
    state,
    summary AS current_weather,
    successor AS next_weather,
    count(*) AS transition_count,
    round(sum(temperature_f * 100)::DOUBLE / count(*))::BIGINT / 100 AS avg_temp_at_transition
FROM (
    SELECT *, lead(summary) OVER w AS successor
    FROM {{last_month_readings}}
    WINDOW w AS (PARTITION BY city, state ORDER BY recorded_at, event_id)
    QUALIFY successor IS NOT NULL
)
GROUP BY ALL
HAVING transition_count >= 2
