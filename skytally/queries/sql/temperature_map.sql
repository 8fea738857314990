-- Hourly means weighted by inverse squared distance, at every grid point within 100 km of a town.
WITH places AS (
    SELECT city, state, arg_max(lat, run_id) AS y, arg_max(lon, run_id) AS x
    FROM {{resolved_locations}}
    GROUP BY ALL
    HAVING abs(y) <= 90 AND abs(x) <= 180
),
points AS (
    SELECT *, unnest(range(-360, 360)) / 2 AS lon
    FROM (SELECT *, unnest(range(-179, 180)) / 2 AS lat FROM places)
    WHERE abs(lat - y) < 1
),
near AS (
    SELECT *, greatest(1, 2 * 6371 * asin(sqrt(least(1,
        sin(radians(y - lat) / 2) ** 2
        + cos(radians(y)) * cos(radians(lat)) * sin(radians(x - lon) / 2) ** 2)))) AS km
    FROM points
    WHERE km <= 100
),
means AS (
    SELECT city, state, date_trunc('hour', recorded_at) AS hour, avg(temperature_f) AS temp
    FROM current_weather
    GROUP BY ALL
)
SELECT
    hour,
    lat::DECIMAL(4, 1) AS lat,
    lon::DECIMAL(4, 1) AS lon,
    count(*) AS locations,
    min(km) AS nearest_km,
    sum(temp / km ** 2) / sum(1 / km ** 2) AS estimated_temp
FROM means JOIN near USING (city, state)
GROUP BY ALL
