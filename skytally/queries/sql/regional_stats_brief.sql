-- Temperature, humidity and wind per region.
SELECT * EXCLUDE (locations, most_common_weather) FROM {{regional_stats}}
