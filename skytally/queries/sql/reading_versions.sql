-- The arrivals of each event id that differ from the one before, numbered.
WITH arrivals AS (
    SELECT * EXCLUDE (id, created_at) FROM current_weather
    UNION ALL BY NAME
    SELECT * FROM {{accepted_events}} WHERE topic = 'weather.current'
),
compared AS (
    SELECT *, struct_pack(temperature_f, humidity, pressure_hpa, wind_speed_mph, precipitation_inch,
                          weather_code, summary, recorded_at) AS content
    FROM arrivals
),
openers AS (
    FROM compared
    QUALIFY content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY event_id ORDER BY msg_partition NULLS FIRST, msg_offset)
)
SELECT
    event_id,
    row_number() OVER w AS version,
    first(city) OVER w AS city,
    first(state) OVER w AS state,
    content.*,
    msg_partition,
    msg_offset,
    lead(event_id) OVER w IS NULL AS is_current
FROM openers
WINDOW w AS (PARTITION BY event_id ORDER BY msg_partition NULLS FIRST, msg_offset)
