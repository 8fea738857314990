-- Discrete temperature quantiles per state and month.
SELECT
    state,
    month,
    len(sorted) AS readings,
    sorted[(5 * readings + 99) // 100] AS p05,
    sorted[(50 * readings + 99) // 100] AS p50,
    sorted[(95 * readings + 99) // 100] AS p95
FROM (
    SELECT
        state,
        date_trunc('month', recorded_at)::TIMESTAMP AS month,
        list_sort(list(temperature_f::DOUBLE)) AS sorted
    FROM current_weather
    GROUP BY ALL
)
