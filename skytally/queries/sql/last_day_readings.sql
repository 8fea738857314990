-- The readings of the last 24 hours.
FROM current_weather WHERE recorded_at >= TIMESTAMP '2024-02-14 06:00:00'
