WITH days AS (
    SELECT zone_id, period, count(*) AS total, count(*) FILTER (status = 'CANCELADO') AS cancelled,
        count(DISTINCT store_id) FILTER (status = 'CANCELADO') AS stores_affected
    FROM {counted_orders} JOIN stores USING (store_id)
    WHERE zone_id IS NOT NULL GROUP BY ALL
)
SELECT zone_id, period, total, cancelled, (sum(total) OVER earlier)::BIGINT AS prior_total,
    (sum(cancelled) OVER earlier)::BIGINT AS prior_cancelled, cancelled / total AS cancel_rate, stores_affected
FROM days
WINDOW earlier AS (
    PARTITION BY zone_id ORDER BY period RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY cancelled >= 3 AND prior_total >= 20 AND cancelled * prior_total > 3 * prior_cancelled * total
