-- Changes of more than 2 degrees an hour.
SELECT * EXCLUDE (rate), round(rate) / 100 AS temp_change_rate_per_hour
FROM {{recent_steps}}
WHERE abs(rate) > 200
