-- The five hottest and five coldest readings.
SELECT category, city, state, temperature_f::DOUBLE AS temperature_f, humidity, recorded_at
FROM (SELECT *, unnest(['Hottest', 'Coldest']) AS category FROM {{last_day_readings}})
QUALIFY 5 >= row_number() OVER (
    PARTITION BY category ORDER BY if(category = 'Hottest', -1, 1) * temperature_f, event_id
)
