WITH placed AS (
    SELECT unnest(['zone', 'region', 'all']) AS level, unnest([zone_id::VARCHAR, region_name, 'all']) AS place,
        ordered_at::DATE + ((8 - isodow(ordered_at)) % 7)::INT AS period, status
    FROM order_facts LEFT JOIN stores USING (store_id) LEFT JOIN zones USING (zone_id)
    WHERE ordered_at IS NOT NULL AND lower(status) IN ('entregado', 'cancelado')
),
weeks AS (
    SELECT level, coalesce(place, 'unknown') AS area, period, count(*) AS total,
        count(*) FILTER (status = 'ENTREGADO') AS delivered, count(*) FILTER (status = 'CANCELADO') AS cancelled
    FROM placed GROUP BY ALL
)
SELECT *, (total - total_last_year) / total_last_year AS growth
FROM weeks
LEFT JOIN (SELECT level, area, period + 364 AS period, total AS total_last_year FROM weeks) USING (level, area, period)
