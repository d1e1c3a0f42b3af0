WITH gaps AS (
    SELECT store_id, lag(period) OVER days + 1 AS gap_start, period - 1 AS gap_end,
        lag(total) OVER days AS total_before, total AS total_after
    FROM {order_series}
    WINDOW days AS (PARTITION BY store_id ORDER BY period)
)
SELECT store_id, gap_start, gap_end, (gap_end - gap_start + 1)::INT AS gap_days,
    (SELECT count(DISTINCT holiday_date) FROM holiday_calendar WHERE holiday_date BETWEEN gap_start AND gap_end)::INT
        AS holiday_days,
    total_before, total_after
FROM gaps
WHERE gap_days >= 3
