-- Silences of more than an hour.
SELECT
    city,
    state,
    lag(recorded_at) OVER (PARTITION BY city, state ORDER BY recorded_at) AS gap_start,
    recorded_at AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) / 60000000 AS gap_minutes,
    ceil(gap_minutes / 30)::BIGINT - 1 AS missed_polls
FROM current_weather
QUALIFY gap_minutes > 60
