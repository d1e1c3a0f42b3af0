SELECT store_id, 1 + row_number() OVER (PARTITION BY store_id ORDER BY period)::INT AS sheet_row, period,
    total_forecast, delivered_forecast, cancelled_forecast, date_trunc('second', generated_at) AS generated_at
FROM (SELECT * FROM {runs} QUALIFY generated_at = max(generated_at) OVER (PARTITION BY store_id))
