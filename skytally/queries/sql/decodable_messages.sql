-- The distinct messages of the two topics whose known fields all have their types.
WITH fields (topics, expected, names) AS (
    VALUES
        ('%', 'text', ['event_id', 'city', 'state']),
        ('%', 'number', ['temperature_f', 'pressure_hpa', 'wind_speed_mph', 'precipitation_inch']),
        ('%', 'integer', ['humidity']),
        ('%', 'time', ['recorded_at']),
        ('%current', 'text', ['summary']),
        ('%current', 'integer', ['weather_code']),
        ('%comparison', 'text', ['current_summary', 'forecast_summary', 'message']),
        ('%comparison', 'integer', ['current_weather_code', 'forecast_weather_code']),
        ('%comparison', 'time', ['current_time', 'forecast_hour'])
)
FROM (SELECT DISTINCT *, try_cast(decode(msg_value) AS JSON) AS doc FROM topic_messages)
WHERE topic IN ('weather.current', 'weather.forecast_comparison')
    AND json_type(doc) = 'OBJECT'
    AND NOT EXISTS (
        FROM json_each(doc) JOIN fields ON topic LIKE topics AND list_contains(names, key)
        WHERE type != 'NULL' AND NOT CASE expected
            WHEN 'text' THEN type = 'VARCHAR'
            WHEN 'number' THEN (type LIKE '%INT' OR type = 'DOUBLE')
                AND coalesce(isfinite(try_cast(value AS DOUBLE)), false)
            WHEN 'integer' THEN type LIKE '%INT' AND try_cast(value AS BIGINT) IS NOT NULL
            ELSE (value ->> '$') SIMILAR TO
                    '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)'
                AND try_strptime(left(value ->> '$', 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
        END
    )
