WITH sides AS (
    SELECT store_id, list(DISTINCT total) AS levels, list(total) FILTER (period < '2025-06-01') AS earlier,
        list(total) FILTER (period >= '2025-06-01') AS recent
    FROM {daily_totals} GROUP BY store_id
)
SELECT store_id, len(earlier) AS earlier_days, len(recent) AS recent_days,
    list_avg(earlier) AS earlier_mean, list_avg(recent) AS recent_mean,
    list_max([
        abs(len([t FOR t IN earlier IF t <= v]) / len(earlier) - len([t FOR t IN recent IF t <= v]) / len(recent))
        FOR v IN levels
    ]) AS distance
FROM sides
WHERE len(earlier) >= 28 AND len(recent) >= 28
