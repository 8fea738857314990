-- Unbroken runs of one kind of extreme weather.
WITH marked AS (
    SELECT
        *,
        event_type IS DISTINCT FROM lag(event_type) OVER w
            OR recorded_at > lag(recorded_at) OVER w + INTERVAL 60 MINUTE AS opens
    FROM {{classified_readings}}
    WINDOW w AS (PARTITION BY city, state ORDER BY recorded_at, event_id)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER w AS episode
    FROM marked
    WHERE event_type IS NOT NULL
    WINDOW w AS (PARTITION BY city, state ORDER BY recorded_at, event_id)
)
SELECT
    city,
    state,
    episode,
    event_type,
    min(recorded_at) AS started_at,
    max(recorded_at) AS ended_at,
    count(*) AS readings,
    CASE event_type
        WHEN 'Extreme Heat' THEN max(temperature_f)
        WHEN 'Extreme Cold' THEN min(temperature_f)
        WHEN 'High Winds' THEN max(wind_speed_mph)
        ELSE max(precipitation_inch)
    END::DOUBLE AS peak
FROM numbered
GROUP BY city, state, episode, event_type
