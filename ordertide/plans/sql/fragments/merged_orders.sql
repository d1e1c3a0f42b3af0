-- The orders after each one's highest change.
SELECT order_id, store_id, ordered_at, status, NULL::BIGINT AS change_id
FROM order_facts
WHERE order_id NOT IN (SELECT order_id FROM order_changes)
UNION ALL
SELECT DISTINCT order_id, store_id, ordered_at, status, change_id
FROM order_changes
WHERE op <> 'D' AND change_id IN (SELECT max(change_id) FROM order_changes GROUP BY order_id)
