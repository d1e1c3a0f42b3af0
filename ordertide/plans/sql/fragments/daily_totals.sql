-- Each store's total on every day from its first counted order to its last.
WITH series AS {order_series},
days AS (
    SELECT store_id, unnest(generate_series(min(period), max(period), INTERVAL 1 DAY))::DATE AS period
    FROM series GROUP BY store_id
)
SELECT store_id, period, coalesce(total, 0) AS total
FROM days LEFT JOIN series USING (store_id, period)
