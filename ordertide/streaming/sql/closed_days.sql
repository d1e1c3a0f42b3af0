SELECT store_id, period, count(*) AS row_count, count(DISTINCT order_id) AS distinct_orders
FROM {counted_orders}
WHERE loaded_at < period + INTERVAL 96 HOUR AND period + INTERVAL 96 HOUR <= (SELECT max(loaded_at) FROM order_facts)
GROUP BY ALL
