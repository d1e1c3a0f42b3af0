-- Every reported or future store day per metric, with its means. Days with equal features share an input_no.
WITH labels AS (
    SELECT store_id, period, unnest(['total', 'delivered', 'cancelled']) AS metric,
        unnest([total, delivered, cancelled]) AS orders
    FROM {summary_series}
),
days AS (
    SELECT store_id, period, metric, false AS is_future, coalesce(orders, 0) AS actual,
        coalesce(avg(orders) OVER (PARTITION BY store_id, metric ORDER BY period ROWS 2 PRECEDING), 0) AS ma_3,
        coalesce(avg(orders) OVER (PARTITION BY store_id, metric ORDER BY period ROWS 6 PRECEDING), 0) AS ma_7
    FROM labels
    UNION ALL
    SELECT store_id, unnest(generate_series(max(period) + 1, max(period) + INTERVAL 6 MONTH, INTERVAL 1 DAY))::DATE,
        metric, true, NULL, 0, 0
    FROM labels GROUP BY store_id, metric
)
SELECT *, dense_rank() OVER (ORDER BY metric, period, ma_3, ma_7)::INT AS input_no FROM days
