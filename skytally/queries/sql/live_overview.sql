-- Daily totals of the alerts, and of three results over the readings after all messages.
WITH merged AS MATERIALIZED (FROM {{consumed_readings}})
SELECT
    output,
    time::DATE AS day,
    count(*) AS row_count,
    sum(readings)::BIGINT AS readings,
    sum(figure::DECIMAL(28, 3))::DOUBLE AS value_sum
FROM (
    WITH current_weather AS (FROM merged)
    SELECT 'rain_spells' AS output, started_at AS time, readings, total_precip AS figure
    FROM {{rain_spells}}
    UNION ALL
    SELECT 'rapid_changes', day, rises + falls, fastest_rate FROM {{rapid_change_days}}
    UNION ALL
    SELECT 'regional_windows', window_start, readings, avg_temp FROM {{regional_windows}}
    UNION ALL
    SELECT 'alerts', recorded_at, NULL, NULL FROM {{extreme_alerts}}
)
GROUP BY ALL
