WITH totals AS {daily_totals},
origins AS (
    SELECT store_id, period AS origin, list(total) OVER (PARTITION BY store_id ORDER BY period ROWS 6 PRECEDING) AS week
    FROM totals
    QUALIFY isodow(period) = 1 AND len(week) = 7
),
forecasts AS (SELECT *, unnest(generate_series(1, 28))::INT AS ahead FROM origins)
SELECT forecasts.store_id, (ahead + 6) // 7 AS lead_week, count(*) AS forecast_count,
    sqrt(avg((week[(ahead - 1) % 7 + 1] - total) ** 2)) AS seasonal_rmse,
    sqrt(avg((list_avg(week) - total) ** 2)) AS flat_rmse
FROM forecasts JOIN totals ON totals.store_id = forecasts.store_id AND period = origin + ahead
GROUP BY ALL
