WITH days AS (
    SELECT store_id, unnest(generate_series(max(period) + 1, max(period) + INTERVAL 6 MONTH, INTERVAL 1 DAY))::DATE
        AS period, max(period) AS last_day
    FROM {counted_orders} GROUP BY store_id
)
SELECT *, isodow(period)::INT - 1 AS weekday, (isodow(period) >= 6)::INT AS is_weekend,
    day(period)::INT AS day_of_month, month(period)::INT AS month, year(period)::INT AS year,
    period IN (SELECT holiday_date FROM holiday_calendar) AS is_holiday, 0::DOUBLE AS ma_3, 0::DOUBLE AS ma_7
FROM days
