-- Reported quantities per store and day.
SELECT store_id, summary_date AS period, sum(coalesce(quantity, 0))::BIGINT AS total,
    sum(coalesce(quantity, 0)) FILTER (status = 'Entregado')::BIGINT AS delivered,
    sum(coalesce(quantity, 0)) FILTER (status = 'Cancelado')::BIGINT AS cancelled
FROM status_summary
WHERE summary_date IS NOT NULL
GROUP BY ALL
