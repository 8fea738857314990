-- Systems of touching wet cells. Each cell is labelled with the least cell that reaches it.
WITH RECURSIVE squares AS (
    SELECT
        city, state,
        try_cast(floor(arg_max(lat, run_id)) AS INT) AS y,
        try_cast(floor(arg_max(lon, run_id)) AS INT) AS x
    FROM {{resolved_locations}}
    GROUP BY ALL
),
wet AS (
    SELECT *, dense_rank() OVER (ORDER BY hour, y, x) AS cell
    FROM (SELECT *, date_trunc('hour', recorded_at) AS hour FROM current_weather)
    JOIN squares USING (city, state)
    WHERE precipitation_inch > 0 AND y IS NOT NULL AND x IS NOT NULL
),
cells AS (SELECT DISTINCT cell, hour, y, x FROM wet),
links AS (
    SELECT a.cell AS a, b.cell AS b
    FROM (SELECT *, hour + to_hours(unnest([-1, 0, 1])) AS near FROM cells) a
    JOIN cells b ON b.hour = a.near AND abs(a.y::BIGINT - b.y) <= 1 AND abs(a.x::BIGINT - b.x) <= 1
),
reached (seed, cell) AS (
    SELECT a, a FROM links GROUP BY a HAVING min(b) = a
    UNION
    SELECT seed, b FROM reached JOIN links ON a = cell
)
SELECT
    min(hour) AS first_hour,
    arg_min(y, cell) AS origin_lat,
    arg_min(x, cell) AS origin_lon,
    max(hour) AS last_hour,
    count(DISTINCT cell) AS cells,
    count(DISTINCT (city, state)) AS locations,
    count(*) AS readings,
    max(precipitation_inch)::DOUBLE AS max_precip
FROM wet JOIN (SELECT cell, min(seed) AS origin FROM reached GROUP BY cell) USING (cell)
GROUP BY origin
