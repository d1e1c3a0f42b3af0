SELECT store_id, period, total, count(*) OVER (PARTITION BY store_id) AS series_days,
    (series_days + 4) // 5 AS holdout_days,
    row_number() OVER (PARTITION BY store_id ORDER BY md5(concat_ws('|', 42, store_id, period))) <= holdout_days
        AS is_holdout
FROM {order_series}
