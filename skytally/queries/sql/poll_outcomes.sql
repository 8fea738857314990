-- Successful and failed calls per poll.
SELECT
    poll_id,
    count(*) FILTER (reason IS NULL) AS success,
    count(*) - success AS failed,
    success - count(event_id) AS without_forecast,
    min(fetched_at) AS first_fetched_at,
    max(fetched_at) AS last_fetched_at
FROM {{checked_responses}} LEFT JOIN {{forecast_events}} USING (response_id)
GROUP BY poll_id
