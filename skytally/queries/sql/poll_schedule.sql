-- Each run's rounds from its first response to its last, with the calls due and made.
WITH entries AS (
    SELECT run_id, city, state, count(*) AS listed FROM {{resolved_locations}} GROUP BY ALL
),
runs AS (
    SELECT DISTINCT run_id, started_at, interval_minutes
    FROM producer_runs JOIN {{configured_locations}} USING (run_id) SEMI JOIN entries USING (run_id)
),
calls AS (
    SELECT
        run_id, city, state,
        (epoch_us(fetched_at) - epoch_us(started_at)) // 60000000 // interval_minutes AS round_number,
        count(DISTINCT response_id) AS made,
        min(fetched_at) AS first_at
    FROM weather_responses JOIN runs USING (run_id)
    WHERE fetched_at >= started_at
    GROUP BY ALL
),
rounds AS (
    SELECT run_id, unnest(generate_series(min(round_number), max(round_number))) AS round_number
    FROM calls
    GROUP BY run_id
)
SELECT
    run_id,
    round_number,
    interval_minutes,
    started_at + to_minutes(round_number * interval_minutes) AS due_at,
    sum(listed)::BIGINT AS expected_calls,
    sum(coalesce(made, 0))::BIGINT AS calls,
    sum(greatest(listed - coalesce(made, 0), 0))::BIGINT AS missing_calls,
    sum(greatest(made - coalesce(listed, 0), 0))::BIGINT AS unexpected_calls,
    (epoch_us(min(first_at)) - epoch_us(due_at)) / 1000000 AS delay_seconds
FROM (FROM rounds JOIN entries USING (run_id))
FULL JOIN calls USING (run_id, round_number, city, state)
JOIN runs USING (run_id)
GROUP BY run_id, round_number, interval_minutes, started_at
