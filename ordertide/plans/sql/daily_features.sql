SELECT *, isodow(period)::INT - 1 AS weekday, (isodow(period) >= 6)::INT AS is_weekend,
    day(period)::INT AS day_of_month, month(period)::INT AS month, year(period)::INT AS year,
    period IN (SELECT holiday_date FROM holiday_calendar) AS is_holiday,
    avg(total) OVER three AS total_ma_3, avg(total) OVER seven AS total_ma_7,
    avg(delivered) OVER three AS delivered_ma_3, avg(delivered) OVER seven AS delivered_ma_7,
    avg(cancelled) OVER three AS cancelled_ma_3, avg(cancelled) OVER seven AS cancelled_ma_7
FROM {summary_series}
WINDOW three AS (PARTITION BY store_id ORDER BY period ROWS 2 PRECEDING),
    seven AS (PARTITION BY store_id ORDER BY period ROWS 6 PRECEDING)
