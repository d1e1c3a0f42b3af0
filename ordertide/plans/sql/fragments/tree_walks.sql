-- Every node that each distinct input passes in each saved tree, with the node before it.
WITH RECURSIVE inputs AS MATERIALIZED (
    SELECT DISTINCT input_no, metric, period, ma_3, ma_7,
        period IN (SELECT holiday_date FROM holiday_calendar) AS is_holiday
    FROM {model_inputs}
),
walks AS (
    SELECT input_no, node_id AS tree, 0::SMALLINT AS step, NULL::BIGINT AS parent_id, node_id
    FROM inputs JOIN forest_nodes USING (metric) WHERE node_depth = 0
    UNION ALL
    SELECT input_no, tree, step + 1, parent.node_id, child.node_id
    FROM walks
    JOIN inputs USING (input_no)
    JOIN forest_nodes AS parent ON parent.node_id = walks.node_id
    JOIN forest_nodes AS child ON child.node_id = CASE (
        CASE parent.feature
            WHEN 'weekday' THEN isodow(period) - 1 WHEN 'is_weekend' THEN (isodow(period) >= 6)::INT
            WHEN 'day_of_month' THEN day(period) WHEN 'month' THEN month(period) WHEN 'year' THEN year(period)
            WHEN 'is_holiday' THEN is_holiday::INT WHEN 'ma_3' THEN ma_3 WHEN 'ma_7' THEN ma_7
        END <= parent.threshold
    ) WHEN true THEN parent.left_id WHEN false THEN parent.right_id END
)
SELECT * FROM walks
