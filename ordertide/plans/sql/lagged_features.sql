SELECT *, isodow(period)::INT - 1 AS weekday, day(period)::INT AS day_of_month, month(period)::INT AS month,
    period IN (SELECT holiday_date FROM holiday_calendar) AS is_holiday,
    lag(total, 1) OVER days AS lag_1, lag(total, 7) OVER days AS lag_7, lag(total, 14) OVER days AS lag_14,
    avg(total) OVER (days ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS prior_mean_3,
    avg(total) OVER (days ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS prior_mean_7,
    avg(total) OVER (days ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS prior_mean_28
FROM {daily_totals}
WINDOW days AS (PARTITION BY store_id ORDER BY period)
