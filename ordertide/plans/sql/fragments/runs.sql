-- The archive without retried inserts.
SELECT store_id, forecast_date AS period, total_forecast, delivered_forecast, cancelled_forecast, generated_at
FROM forecast_archive
QUALIFY row_number() OVER (PARTITION BY store_id, generated_at, forecast_date ORDER BY forecast_id DESC) = 1
