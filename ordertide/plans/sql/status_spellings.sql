SELECT 'order_facts' AS source, status, count(*) AS row_count,
    min(ordered_at)::DATE AS first_day, max(ordered_at)::DATE AS last_day,
    CASE WHEN status = 'ENTREGADO' THEN 'delivered' WHEN status = 'CANCELADO' THEN 'cancelled'
        WHEN lower(status) IN ('entregado', 'cancelado') THEN 'total_only' ELSE 'nothing' END AS feeds
FROM order_facts GROUP BY status
UNION ALL
SELECT 'status_summary', status, count(*), min(summary_date), max(summary_date),
    CASE status WHEN 'Entregado' THEN 'delivered' WHEN 'Cancelado' THEN 'cancelled' ELSE 'total_only' END
FROM status_summary GROUP BY status
