SELECT store_id, summary_date + ((8 - isodow(summary_date)) % 7)::INT AS period,
    coalesce(sum(quantity), 0)::BIGINT AS total,
    coalesce(sum(quantity) FILTER (status = 'Entregado'), 0)::BIGINT AS delivered,
    coalesce(sum(quantity) FILTER (status = 'Cancelado'), 0)::BIGINT AS cancelled,
    count(DISTINCT summary_date)::INT AS reported_days
FROM status_summary
WHERE summary_date IS NOT NULL AND status IN ('Entregado', 'Cancelado')
GROUP BY ALL
