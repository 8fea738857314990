-- How often each weather code is sent, with its label.
SELECT
    sent.weather_code,
    coalesce(summary, 'Unknown') AS summary,
    count(*) FILTER (is_current) AS current_count,
    count(*) FILTER (NOT is_current) AS hourly_count
FROM (
    SELECT weather_code, true AS is_current FROM {{current_events}}
    UNION ALL
    SELECT coalesce(unnest(doc ->> '$.hourly.weather_code[*]')::BIGINT, 0), false
    FROM {{usable_responses}}
) sent
LEFT JOIN weather_codes USING (weather_code)
GROUP BY ALL
