WITH days AS (SELECT *, period IN (SELECT holiday_date FROM holiday_calendar) AS is_holiday FROM {daily_totals}),
wanted AS (
    SELECT store_id, period AS holiday_date, total, period + unnest([-14, -7, 7, 14]) AS nearby
    FROM days WHERE is_holiday
)
SELECT store_id, holiday_date, total, count(ordinary)::INT AS comparison_days, avg(ordinary) AS usual_total,
    total / nullif(usual_total, 0) AS lift
FROM wanted
LEFT JOIN (SELECT store_id, period AS nearby, total AS ordinary FROM days WHERE NOT is_holiday) USING (store_id, nearby)
GROUP BY store_id, holiday_date, total
