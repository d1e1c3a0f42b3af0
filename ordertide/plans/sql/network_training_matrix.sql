WITH days AS (
    SELECT ordered_at::DATE AS period, count(*) AS total,
        sum(1) FILTER (status = 'ENTREGADO')::BIGINT AS delivered,
        sum(1) FILTER (status = 'CANCELADO')::BIGINT AS cancelled
    FROM order_facts
    WHERE ordered_at IS NOT NULL AND lower(status) IN ('entregado', 'cancelado')
    GROUP BY ALL
),
labels AS (
    SELECT period, unnest(['total', 'delivered', 'cancelled']) AS metric,
        unnest([total, delivered, cancelled]) AS orders
    FROM days
)
SELECT period, metric, isodow(period)::INT - 1 AS weekday, (isodow(period) >= 6)::INT AS is_weekend,
    day(period)::INT AS day_of_month, month(period)::INT AS month, year(period)::INT AS year,
    period IN (SELECT holiday_date FROM holiday_calendar) AS is_holiday,
    coalesce(avg(orders) OVER (PARTITION BY metric ORDER BY period ROWS 2 PRECEDING), 0) AS ma_3,
    coalesce(avg(orders) OVER (PARTITION BY metric ORDER BY period ROWS 6 PRECEDING), 0) AS ma_7,
    coalesce(orders, 0) AS label
FROM labels
