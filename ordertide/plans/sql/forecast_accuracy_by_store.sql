WITH pairs AS (
    SELECT store_id, unnest(['total', 'delivered', 'cancelled']) AS metric,
        unnest([total_forecast, delivered_forecast, cancelled_forecast]) AS forecast,
        unnest([coalesce(total, 0), coalesce(delivered, 0), coalesce(cancelled, 0)]) AS actual
    FROM {current_forecasts} LEFT JOIN {order_series} USING (store_id, period)
    WHERE period <= '2025-08-31'
)
SELECT store_id, metric, count(*) AS day_count, sum(forecast)::BIGINT AS forecast_sum,
    sum(actual)::BIGINT AS actual_sum, avg(forecast - actual) AS bias, avg(abs(forecast - actual)) AS mae,
    sqrt(avg((forecast - actual) ** 2)) AS rmse, sum(abs(forecast - actual)) / nullif(actual_sum, 0) AS wape
FROM pairs
GROUP BY store_id, metric
