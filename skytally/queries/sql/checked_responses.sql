-- Each weather response, with the reason why it is not usable, if it is not.
WITH parsed AS (SELECT DISTINCT *, try_cast(body AS JSON) AS doc FROM weather_responses),
fields (name, expected) AS (
    VALUES
        ('time', 'text'),
        ('temperature_2m', 'number'),
        ('relative_humidity_2m', 'integer'),
        ('surface_pressure', 'number'),
        ('wind_speed_10m', 'number'),
        ('precipitation', 'number'),
        ('weather_code', 'integer')
),
known (place, expected) AS (
    SELECT unnest(['$.current', '$.hourly']), 'OBJECT'
    UNION ALL
    SELECT '$.hourly.' || name, 'ARRAY' FROM fields
    UNION ALL
    SELECT unnest(['$.current.' || name, '$.hourly.' || name || '[]']), expected FROM fields
),
mistyped AS (
    SELECT response_id
    FROM parsed
    JOIN LATERAL json_tree(doc) ON type != 'NULL'
    JOIN known ON place = regexp_replace(fullkey, '\[\d+\]', '[]')
    WHERE NOT CASE expected
        WHEN 'text' THEN type = 'VARCHAR'
        WHEN 'number' THEN type LIKE '%INT' OR type = 'DOUBLE'
        WHEN 'integer' THEN type LIKE '%INT' AND try_cast(value AS BIGINT) IS NOT NULL
        ELSE type = expected
    END
)
SELECT
    *,
    CASE
        WHEN status IS NULL THEN 'transport'
        WHEN status != 200 THEN 'http_status'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN response_id IN (FROM mistyped) THEN 'bad_json'
        WHEN coalesce(json_array_length(doc, '$.hourly.time'), 0) < 2 THEN 'few_hours'
        WHEN EXISTS (FROM fields WHERE coalesce(json_array_length(doc, '$.hourly.' || name), 0) < 2)
            THEN 'short_hourly'
    END AS reason
FROM parsed
