-- The hourly trends of the ten locations with the most hours.
SELECT city, state, concat(city, ', ', state) AS location, * EXCLUDE (city, state, hours)
FROM (SELECT *, count(*) OVER (PARTITION BY city, state) AS hours FROM {{hourly_trends_brief}})
QUALIFY dense_rank() OVER (ORDER BY hours DESC, city, state) <= 10
