-- The hourly trends without the deviation.
SELECT * EXCLUDE (temp_variance) FROM {{hourly_trends}}
