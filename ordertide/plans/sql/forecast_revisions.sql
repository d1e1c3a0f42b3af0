WITH runs AS {runs},
steps AS (
    SELECT *, lag(generated_at) OVER (PARTITION BY store_id ORDER BY generated_at) AS previous_generated_at
    FROM (SELECT DISTINCT store_id, generated_at FROM runs)
),
changes AS (
    SELECT steps.*, newer.period, newer.total_forecast - older.total_forecast AS change
    FROM steps
    JOIN runs AS newer USING (store_id, generated_at)
    LEFT JOIN runs AS older
        ON older.store_id = steps.store_id AND older.period = newer.period
        AND older.generated_at = previous_generated_at
    WHERE previous_generated_at IS NOT NULL
)
SELECT store_id, generated_at, previous_generated_at, count(change) AS shared_days,
    coalesce(sum(change), 0)::BIGINT AS net_change, coalesce(sum(abs(change)), 0)::BIGINT AS absolute_change,
    first(change ORDER BY abs(change) DESC, period) FILTER (change IS NOT NULL) AS largest_change,
    first(period ORDER BY abs(change) DESC, period) FILTER (change IS NOT NULL) AS largest_change_day
FROM changes
GROUP BY ALL
