-- The unrounded week-on-week change per location.
SELECT
    city,
    state,
    s1 / (100 * n1) AS avg_temp_current,
    s0 / (100 * n0) AS avg_temp_last,
    gain / (100 * n1 * n0) AS temp_change,
    100 * gain / nullif(n1 * s0, 0) AS percent_change
FROM {{weekly_totals}}
