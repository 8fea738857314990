-- The twenty largest weekly changes.
SELECT
    city, state, concat(city, ', ', state) AS location,
    * EXCLUDE (city, state),
    if(temp_change > 0, 'Warming', 'Cooling') AS color
FROM {{weekly_comparison_raw}}
ORDER BY abs(temp_change) DESC, city, state
LIMIT 20
