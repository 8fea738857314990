-- Four checks on the stored readings and on the incoming ones.
WITH checked AS (
    SELECT 'stored' AS source, event_id, temperature_f::VARCHAR AS temperature, humidity
    FROM current_weather
    UNION ALL
    SELECT 'incoming', doc ->> 'event_id', doc ->> 'temperature_f', (doc ->> 'humidity')::BIGINT
    FROM {{decodable_messages}}
    WHERE topic = 'weather.current'
),
counts AS (
    SELECT
        sources.source,
        count(checked.source) - count(temperature) AS "Null Temperature Values",
        count(checked.source) - count(humidity) AS "Null Humidity Values",
        count(*) FILTER (humidity NOT BETWEEN 0 AND 100) AS "Invalid Humidity Range (>100 or <0)",
        count(checked.source) - count(DISTINCT event_id) AS "Duplicate Event IDs"
    FROM (VALUES ('stored'), ('incoming')) sources (source)
    LEFT JOIN checked ON checked.source = sources.source
    GROUP BY ALL
)
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (source)) INTO NAME check_type VALUE "count")
