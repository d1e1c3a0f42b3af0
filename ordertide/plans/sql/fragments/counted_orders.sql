-- The delivered and cancelled orders that have a store and a time.
SELECT *, ordered_at::DATE AS period
FROM order_facts
WHERE store_id IS NOT NULL AND ordered_at IS NOT NULL AND lower(status) IN ('entregado', 'cancelado')
