SELECT store_id, period, count(*) AS total,
    sum(1) FILTER (status = 'ENTREGADO')::BIGINT AS delivered,
    sum(1) FILTER (status = 'CANCELADO')::BIGINT AS cancelled,
    CASE WHEN bool_and(loaded_at >= '2025-08-01') THEN 'inserted'
        WHEN bool_or(loaded_at >= '2025-08-01') THEN 'updated' ELSE 'kept' END AS effect
FROM {counted_orders}
GROUP BY ALL
