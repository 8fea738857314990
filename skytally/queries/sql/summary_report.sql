-- The figures of the summary report, as text.
WITH scores AS (
    SELECT
        row_number() OVER (ORDER BY avg_temp_error_f, city, state) AS place,
        concat(city, ', ', state) AS location,
        unnest(['avg_temp_error_f', 'condition_accuracy_pct']) AS metric,
        unnest([avg_temp_error_f, condition_accuracy_pct]) AS figure
    FROM {{reported_accuracy}}
),
figures (section, item, metric, figure) AS (
    SELECT
        'region', region,
        unnest(['avg_temp', 'min_temp', 'max_temp']), unnest([avg_temp, min_temp, max_temp])
    FROM {{regional_stats}}
    UNION ALL
    SELECT 'forecast', 'all', metric, round(sum(round(figure * 100)) / count(*)) / 100
    FROM scores GROUP BY metric
    UNION ALL
    SELECT 'most_accurate', concat(place, '. ', location), metric, figure
    FROM scores WHERE place <= 5
)
SELECT section, item, metric, printf('%.2f', figure) AS value FROM figures
UNION ALL
SELECT 'system', 'all', short_name, value
FROM {{system_health}}
JOIN (
    VALUES
        ('Total Cities Tracked', 'cities'),
        ('Total Weather Readings', 'readings'),
        ('Latest Reading Time', 'latest_reading')
) renamed (metric, short_name) USING (metric)
