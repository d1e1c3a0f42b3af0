-- Each model input with the values at which its walks end.
WITH ends AS (SELECT input_no, arg_max(node_id, step) AS node_id FROM {tree_walks} GROUP BY input_no, tree),
listed AS (SELECT input_no, list(node_value) AS tree_values FROM ends JOIN forest_nodes USING (node_id) GROUP BY ALL)
SELECT * FROM {model_inputs} JOIN listed USING (input_no)
