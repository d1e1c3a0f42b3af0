SELECT store_id, period, metric, actual, list_avg(tree_values) AS prediction,
    list_aggregate(tree_values, 'quantile_cont', 0.025) AS lower_bound,
    list_aggregate(tree_values, 'quantile_cont', 0.975) AS upper_bound,
    sqrt(avg((list_avg(tree_values) - actual) ** 2) OVER (PARTITION BY store_id, metric)) AS series_rmse
FROM {tree_values}
WHERE NOT is_future
