-- The rounded week-on-week change per location, with its trend.
SELECT
    city,
    state,
    round(s1 / n1)::BIGINT / 100 AS current_week_avg,
    round(s0 / n0)::BIGINT / 100 AS last_week_avg,
    round(gain / (n1 * n0))::BIGINT / 100 AS temp_change,
    round(10000 * gain / nullif(n1 * s0, 0))::BIGINT / 100 AS percent_change,
    ['❄️ Cooling', '→ Stable', '🔥 Warming'][sign(gain) + 2] AS trend
FROM {{weekly_totals}}
