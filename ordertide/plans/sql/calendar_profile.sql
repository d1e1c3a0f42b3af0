WITH days AS (SELECT *, avg(total) OVER (PARTITION BY store_id) AS store_mean FROM {daily_totals}),
buckets AS (
    SELECT *, unnest(['weekday', 'day_of_month', 'month']) AS calendar_field,
        unnest([isodow(period) - 1, day(period), month(period)])::INT AS bucket
    FROM days
)
SELECT store_id, calendar_field, bucket, count(*) AS day_count, avg(total) AS mean_total,
    median(total) AS median_total, avg(total) / any_value(store_mean) AS demand_index
FROM buckets
GROUP BY ALL
