SELECT store_id, count(period) AS series_days, min(period) AS first_day, max(period) AS last_day,
    count(delivered) AS delivered_days, count(cancelled) AS cancelled_days,
    CASE WHEN series_days = 0 THEN 'no_orders' WHEN delivered_days = 0 THEN 'no_delivered'
        WHEN cancelled_days = 0 THEN 'no_cancelled' WHEN series_days = 1 THEN 'too_short'
        WHEN last_day + INTERVAL 6 MONTH <= '2025-09-03' THEN 'stale' ELSE 'ready' END AS verdict
FROM stores FULL JOIN {order_series} USING (store_id)
GROUP BY store_id
