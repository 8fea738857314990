-- The readings of the last 30 days.
FROM current_weather WHERE recorded_at >= TIMESTAMP '2024-01-16 06:00:00'
