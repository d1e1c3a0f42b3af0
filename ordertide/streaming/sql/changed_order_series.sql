SELECT store_id, ordered_at::DATE AS period, count(*) AS total,
    sum(1) FILTER (status = 'ENTREGADO')::BIGINT AS delivered,
    sum(1) FILTER (status = 'CANCELADO')::BIGINT AS cancelled
FROM {merged_orders}
WHERE store_id IS NOT NULL AND ordered_at IS NOT NULL AND lower(status) IN ('entregado', 'cancelado')
GROUP BY ALL
