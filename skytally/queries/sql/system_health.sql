-- Six headline figures, as text.
SELECT unnest(map_keys(figures)) AS metric, unnest(map_values(figures)) AS value
FROM (
    SELECT MAP {
        'Total Cities Tracked': count(DISTINCT concat(city, ', ', state))::VARCHAR,
        'Total Weather Readings': count(*)::VARCHAR,
        'Latest Reading Time': strftime(max(recorded_at), '%Y-%m-%d %H:%M:%S'),
        'Oldest Reading Time': strftime(min(recorded_at), '%Y-%m-%d %H:%M:%S'),
        'Data Coverage (Days)': date_sub('day', min(recorded_at), max(recorded_at))::VARCHAR,
        'Average Readings Per City':
            round(count(*) / nullif(count(DISTINCT (city, state)), 0))::BIGINT::VARCHAR
    } AS figures
    FROM current_weather
)
