SELECT store_id, period, is_future,
    round_even(max(list_avg(tree_values)) FILTER (metric = 'total'), 0)::BIGINT AS total_forecast,
    round_even(max(list_avg(tree_values)) FILTER (metric = 'delivered'), 0)::BIGINT AS delivered_forecast,
    round_even(max(list_avg(tree_values)) FILTER (metric = 'cancelled'), 0)::BIGINT AS cancelled_forecast,
    TIMESTAMP '2025-09-03 06:00:00' AS generated_at
FROM {tree_values}
GROUP BY store_id, period, is_future
