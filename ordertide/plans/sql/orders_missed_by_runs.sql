SELECT runs.store_id, generated_at,
    count(*) FILTER (loaded_at <= generated_at) AS known_orders,
    max(period) FILTER (loaded_at <= generated_at) AS last_known_day,
    count(*) FILTER (loaded_at > generated_at) AS missed_orders,
    count(DISTINCT period) FILTER (loaded_at > generated_at) AS missed_days,
    min(period) FILTER (loaded_at > generated_at) AS first_missed_day
FROM (SELECT DISTINCT store_id, generated_at FROM forecast_archive) AS runs
LEFT JOIN {counted_orders} AS placed ON placed.store_id = runs.store_id AND ordered_at < generated_at
GROUP BY ALL
