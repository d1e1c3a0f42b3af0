WITH zoned AS (
    SELECT *, date_trunc('month', period)::DATE AS month_start,
        sum(total_forecast) OVER (PARTITION BY zone_id, period)::BIGINT AS day_total
    FROM {runs} JOIN stores USING (store_id)
    WHERE zone_id IS NOT NULL AND generated_at = (SELECT max(generated_at) FROM forecast_archive)
)
SELECT zone_id, month_start, region_name, count(DISTINCT store_id) AS store_count,
    sum(total_forecast)::BIGINT AS total_forecast, sum(delivered_forecast)::BIGINT AS delivered_forecast,
    sum(cancelled_forecast)::BIGINT AS cancelled_forecast,
    first(period ORDER BY day_total DESC, period) AS peak_day, max(day_total) AS peak_total
FROM zoned LEFT JOIN zones USING (zone_id)
GROUP BY ALL
