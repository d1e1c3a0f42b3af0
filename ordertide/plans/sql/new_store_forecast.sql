WITH recent AS (
    SELECT store_id, any_value(category) AS category, list(isodow(period)) AS weekdays
    FROM {counted_orders} JOIN stores USING (store_id)
    WHERE opened_on < '2025-07-07' AND period BETWEEN '2025-07-07' AND '2025-08-31'
    GROUP BY store_id
),
levels AS (
    SELECT category, weekday, len([d FOR d IN weekdays IF d = weekday]) / 8 AS level
    FROM (SELECT *, unnest(generate_series(1, 7)) AS weekday FROM recent)
),
trades AS (SELECT category, weekday, count(*) AS peers, median(level) AS level FROM levels GROUP BY ALL),
everyone AS (SELECT weekday, count(*) AS peers, median(level) AS level FROM levels GROUP BY ALL),
days AS (
    SELECT store_id, category,
        unnest(generate_series(greatest(opened_on, DATE '2025-09-01'), DATE '2026-02-28', INTERVAL 1 DAY))::DATE
            AS period
    FROM stores WHERE opened_on > '2025-08-03'
)
SELECT store_id, period, coalesce(trades.peers, everyone.peers, 0) AS peer_count,
    coalesce(trades.level, everyone.level) AS total_forecast
FROM days
LEFT JOIN trades ON trades.category = days.category AND trades.weekday = isodow(period)
LEFT JOIN everyone ON everyone.weekday = isodow(period)
