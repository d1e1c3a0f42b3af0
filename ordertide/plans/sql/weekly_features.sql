WITH weeks AS (
    SELECT store_id, period,
        sum(if(status IN ('Entregado', 'Cancelado'), quantity, 0))::BIGINT AS total,
        sum(if(status = 'Entregado', quantity, 0))::BIGINT AS delivered,
        sum(if(status = 'Cancelado', quantity, 0))::BIGINT AS cancelled
    FROM {status_weeks} GROUP BY ALL
)
SELECT *, year(period)::INT AS year, week(period)::INT AS iso_week, 0 AS weekday, 0 AS is_weekend,
    period IN (SELECT holiday_date FROM holiday_calendar) AS is_holiday,
    avg(total) OVER three AS total_ma_3, avg(total) OVER seven AS total_ma_7,
    avg(delivered) OVER three AS delivered_ma_3, avg(delivered) OVER seven AS delivered_ma_7,
    avg(cancelled) OVER three AS cancelled_ma_3, avg(cancelled) OVER seven AS cancelled_ma_7
FROM weeks
WINDOW three AS (PARTITION BY store_id ORDER BY period ROWS 2 PRECEDING),
    seven AS (PARTITION BY store_id ORDER BY period ROWS 6 PRECEDING)
