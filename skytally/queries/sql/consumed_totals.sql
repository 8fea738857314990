-- Control totals per table and day after all messages.
SELECT
    table_name,
    recorded_at::DATE AS recorded_date,
    count(*) AS row_count,
    count(DISTINCT (city, state)) AS locations,
    min(recorded_at) AS first_recorded_at,
    max(recorded_at) AS last_recorded_at,
    sum(temperature_f)::DECIMAL(20, 2) AS temperature_sum,
    count(*) - count(created_at) AS missing_created_at
FROM (
    SELECT 'current_weather' AS table_name, * FROM {{consumed_readings}}
    UNION ALL BY NAME
    SELECT 'forecast_comparison' AS table_name, * FROM {{consumed_forecasts}}
)
GROUP BY ALL
