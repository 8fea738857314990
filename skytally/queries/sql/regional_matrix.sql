-- The cells of the regional heat map.
SELECT
    region,
    unnest(['Avg Temp (°F)', 'Avg Humidity (%)', 'Avg Wind Speed (mph)']) AS measure,
    unnest([avg_temp, avg_humidity, avg_wind_speed]) AS value
FROM {{regional_stats}}
