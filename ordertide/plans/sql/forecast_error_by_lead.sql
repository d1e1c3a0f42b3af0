WITH errors AS (
    SELECT generated_at, ceil((period - generated_at::DATE) / 7)::INT AS lead_week,
        coalesce(total, 0) AS actual, total_forecast - actual AS miss
    FROM {runs} LEFT JOIN {order_series} USING (store_id, period)
    WHERE period > generated_at::DATE AND period <= '2025-08-31'
)
SELECT generated_at, lead_week, count(*) AS forecast_count, sum(actual)::BIGINT AS actual_sum,
    avg(miss) AS bias, avg(abs(miss)) AS mae, sqrt(avg(miss ** 2)) AS rmse
FROM errors
GROUP BY ALL
