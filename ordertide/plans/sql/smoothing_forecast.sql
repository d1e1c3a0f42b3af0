WITH RECURSIVE days AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY period) AS day_no FROM {daily_totals}
),
first_weeks AS (
    SELECT store_id, max(period) AS period, avg(total) AS level, list(total ORDER BY isodow(period)) AS totals
    FROM days WHERE day_no <= 7 GROUP BY store_id
),
states AS (
    SELECT store_id, period, 7::BIGINT AS day_no, level, 0::DOUBLE AS trend, [t - level FOR t IN totals] AS seasons
    FROM first_weeks
    UNION ALL
    SELECT store_id, period, day_no, level + 0.9 * trend + 0.1 * miss, 0.9 * trend + 0.01 * miss,
        [seasons[d] + if(d = isodow(period), 0.1 * miss, 0) FOR d IN generate_series(1, 7)]
    FROM (
        SELECT days.*, level, trend, seasons, total - (level + 0.9 * trend + seasons[isodow(days.period)]) AS miss
        FROM states JOIN days ON days.store_id = states.store_id AND days.day_no = states.day_no + 1
    )
),
last_states AS (SELECT * FROM states WHERE day_no >= 14 QUALIFY day_no = max(day_no) OVER (PARTITION BY store_id)),
future AS (
    SELECT *, unnest(generate_series(1, (period + INTERVAL 6 MONTH)::DATE - period))::INT AS ahead FROM last_states
)
SELECT store_id, future.period + ahead AS period,
    greatest(level + 9 * (1 - 0.9 ** ahead) * trend + seasons[isodow(future.period + ahead)], 0) AS total_forecast
FROM future
