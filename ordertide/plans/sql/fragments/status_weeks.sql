-- Reported quantities per store, status and week of that status's own span.
WITH sums AS (
    SELECT store_id, status, summary_date + ((8 - isodow(summary_date)) % 7)::INT AS period,
        sum(coalesce(quantity, 0))::BIGINT AS reported
    FROM status_summary
    WHERE summary_date IS NOT NULL AND status IS NOT NULL
    GROUP BY ALL
),
weeks AS (
    SELECT store_id, status, unnest(generate_series(min(period), max(period), INTERVAL 7 DAY))::DATE AS period
    FROM sums GROUP BY store_id, status
)
SELECT store_id, status, period, coalesce(reported, 0) AS quantity, reported IS NULL AS is_filled
FROM weeks LEFT JOIN sums USING (store_id, status, period)
