WITH moves AS (
    SELECT input_no, step, parent.feature, child.node_value - coalesce(parent.node_value, 0) AS credit
    FROM {tree_walks} AS walks
    JOIN forest_nodes AS child ON child.node_id = walks.node_id
    LEFT JOIN forest_nodes AS parent ON parent.node_id = parent_id
),
credits AS (
    SELECT input_no, avg(credit) FILTER (step = 0) AS base_value,
        sum(if(feature IN ('weekday', 'is_weekend'), credit, 0)) / count_if(step = 0) AS from_week,
        sum(if(feature IN ('day_of_month', 'month', 'year'), credit, 0)) / count_if(step = 0) AS from_date,
        sum(if(feature = 'is_holiday', credit, 0)) / count_if(step = 0) AS from_holiday,
        sum(if(feature IN ('ma_3', 'ma_7'), credit, 0)) / count_if(step = 0) AS from_means,
        sum(credit) / count_if(step = 0) AS prediction
    FROM moves GROUP BY input_no
)
SELECT store_id, period, credits.* EXCLUDE (input_no)
FROM {model_inputs} JOIN credits USING (input_no)
WHERE metric = 'total' AND NOT is_future
