-- Forecast accuracy for locations with at least three pairs.
FROM {{forecast_accuracy}} WHERE total_forecasts >= 3
