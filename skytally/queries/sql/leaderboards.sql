-- Three top-ten lists.
FROM (
    SELECT
        'weekly_change' AS board,
        (row_number() OVER (ORDER BY abs(gain) / (n1 * n0) DESC, city, state))::INT AS rank,
        city, state, round(gain / (n1 * n0))::BIGINT / 100 AS value
    FROM {{weekly_totals}}
    UNION ALL
    SELECT
        'forecast_error', (row_number() OVER (ORDER BY avg_temp_error_f, city, state))::INT,
        city, state, avg_temp_error_f
    FROM {{reported_accuracy}}
    UNION ALL
    SELECT
        'change_rate', (row_number() OVER (ORDER BY abs(rate) DESC, city, state, recorded_at))::INT,
        city, state, round(rate) / 100
    FROM {{recent_steps}}
    WHERE abs(rate) >= 200
)
WHERE rank <= 10
