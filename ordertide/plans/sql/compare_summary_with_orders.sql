WITH tallies AS (
    SELECT store_id, summary_date AS period, lower(status) AS word, sum(quantity) AS reported
    FROM status_summary WHERE summary_date IS NOT NULL AND word IN ('entregado', 'cancelado') GROUP BY ALL
),
counts AS (SELECT store_id, period, lower(status) AS word, count(*) AS recorded FROM {counted_orders} GROUP BY ALL),
days AS (
    SELECT *, abs(coalesce(reported, 0) - coalesce(recorded, 0)) AS gap
    FROM tallies FULL JOIN counts USING (store_id, period, word)
)
SELECT store_id, date_trunc('month', period)::DATE AS month_start,
    if(word = 'entregado', 'delivered', 'cancelled') AS metric,
    coalesce(sum(reported), 0)::BIGINT AS reported, coalesce(sum(recorded), 0)::BIGINT AS recorded,
    count(*) FILTER (gap > 0) AS differing_days, max(gap)::BIGINT AS largest_gap
FROM days
WHERE store_id IN (SELECT store_id FROM status_summary)
GROUP BY ALL
