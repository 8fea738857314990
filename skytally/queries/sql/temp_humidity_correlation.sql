-- The correlation of temperature and humidity per location; null if either is constant.
SELECT city, state, if(both_vary, round(pearson, 3), NULL) AS temp_humidity_correlation, sample_size
FROM (
    SELECT
        city,
        state,
        count(DISTINCT temperature_f) > 1 AND count(DISTINCT humidity) > 1 AS both_vary,
        corr(temperature_f, humidity) AS pearson,
        count(*) AS sample_size
    FROM {{last_month_readings}}
    GROUP BY ALL
)
WHERE sample_size >= 20
