WITH forecasts AS {current_forecasts},
errors AS (
    SELECT store_id, count(*) AS known, quantile_cont(coalesce(total, 0) - total_forecast, [0.025, 0.975]) AS tails
    FROM forecasts LEFT JOIN {order_series} USING (store_id, period)
    WHERE period <= '2025-08-31' GROUP BY store_id
)
SELECT store_id, period, total_forecast, coalesce(known, 0) AS error_count,
    if(known >= 40, greatest(total_forecast + tails[1], 0), NULL) AS lower_bound,
    if(known >= 40, greatest(total_forecast + tails[2], 0), NULL) AS upper_bound
FROM forecasts LEFT JOIN errors USING (store_id)
WHERE period > '2025-08-31'
