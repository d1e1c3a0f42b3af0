WITH labels AS (
    SELECT store_id, period, unnest(['total', 'delivered', 'cancelled']) AS metric,
        unnest([total, delivered, cancelled]) AS orders
    FROM {order_series}
)
SELECT store_id, period, metric, isodow(period)::INT - 1 AS weekday, (isodow(period) >= 6)::INT AS is_weekend,
    day(period)::INT AS day_of_month, month(period)::INT AS month, year(period)::INT AS year,
    period IN (SELECT holiday_date FROM holiday_calendar) AS is_holiday,
    coalesce(avg(orders) OVER (PARTITION BY store_id, metric ORDER BY period ROWS 2 PRECEDING), 0) AS ma_3,
    coalesce(avg(orders) OVER (PARTITION BY store_id, metric ORDER BY period ROWS 6 PRECEDING), 0) AS ma_7,
    coalesce(orders, 0) AS label
FROM labels
