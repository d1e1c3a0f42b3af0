SELECT order_id, store_id, ordered_at::DATE AS order_date, status, loaded_at,
    count(*) OVER (PARTITION BY order_id) AS copies
FROM order_facts
WHERE store_id IS NOT NULL AND ordered_at IS NOT NULL AND status IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY loaded_at DESC, status DESC, ordered_at DESC, store_id DESC
) = 1
