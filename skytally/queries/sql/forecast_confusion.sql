-- Pairs by forecast and observed condition.
SELECT
    forecast_summary,
    actual_summary,
    count(*) AS pair_count,
    round(10000 * count(*) / sum(count(*)) OVER (PARTITION BY forecast_summary)) / 100
        AS pct_of_forecast,
    round(10000 * count(*) / sum(count(*)) OVER (PARTITION BY actual_summary)) / 100
        AS pct_of_actual
FROM {{forecast_pairs}}
GROUP BY forecast_summary, actual_summary
