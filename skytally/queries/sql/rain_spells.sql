-- Spells of wet readings that are at most an hour apart.
SELECT
    city,
    state,
    min(recorded_at) AS started_at,
    max(recorded_at) AS ended_at,
    count(*) AS readings,
    sum(precipitation_inch)::DOUBLE AS total_precip,
    max(precipitation_inch)::DOUBLE AS max_precip
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY city, state ORDER BY recorded_at) AS spell
    FROM (
        SELECT *, recorded_at > lag(recorded_at) OVER w + INTERVAL 60 MINUTE AS opens
        FROM current_weather
        WHERE precipitation_inch > 0
        WINDOW w AS (PARTITION BY city, state ORDER BY recorded_at)
    )
)
GROUP BY city, state, spell
