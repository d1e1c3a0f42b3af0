-- Counted orders per store and day.
SELECT store_id, period, count(*) AS total,
    sum(1) FILTER (status = 'ENTREGADO')::BIGINT AS delivered,
    sum(1) FILTER (status = 'CANCELADO')::BIGINT AS cancelled
FROM {counted_orders}
GROUP BY ALL
