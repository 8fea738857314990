-- Each reading with its rate of change, in hundredths of a degree an hour.
SELECT
    city,
    state,
    recorded_at,
    temperature_f::DOUBLE AS current_temp,
    (lag(temperature_f) OVER w)::DOUBLE AS previous_temp,
    ((temperature_f - lag(temperature_f) OVER w) * 100)::BIGINT * 3600000000
        / nullif(epoch_us(recorded_at) - lag(epoch_us(recorded_at)) OVER w, 0) AS rate
FROM current_weather
WINDOW w AS (PARTITION BY city, state ORDER BY recorded_at, event_id)
