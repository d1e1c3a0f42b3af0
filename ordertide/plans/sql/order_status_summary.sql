SELECT store_id, ordered_at::DATE AS period, status, count(*) AS quantity
FROM order_facts
WHERE store_id IS NOT NULL AND ordered_at IS NOT NULL AND status IS NOT NULL
GROUP BY ALL
