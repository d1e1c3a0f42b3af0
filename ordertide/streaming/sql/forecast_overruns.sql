SELECT store_id, period, total_forecast, 2 * greatest(total_forecast, 0) + 3 AS alert_level,
    count(*) OVER (PARTITION BY store_id, period) AS total, ordered_at AS reached_at
FROM {counted_orders} JOIN {current_forecasts} USING (store_id, period)
QUALIFY row_number() OVER (PARTITION BY store_id, period ORDER BY ordered_at) = alert_level
