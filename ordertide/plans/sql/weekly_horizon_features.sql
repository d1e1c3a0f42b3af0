WITH weeks AS (
    SELECT store_id, max(period) + 7 * unnest(generate_series(1, 26))::INT AS period, max(period) AS last_week
    FROM {status_weeks} GROUP BY store_id
)
SELECT *, year(period)::INT AS year, week(period)::INT AS iso_week, 0 AS weekday, 0 AS is_weekend,
    period IN (SELECT holiday_date FROM holiday_calendar) AS is_holiday, 0::DOUBLE AS ma_3, 0::DOUBLE AS ma_7
FROM weeks
