"""DuckDB reference SQL for the inspection queries."""

from layerloom.plans.evaluation_sql import SCORED_IMAGES
from layerloom.plans.inputs_sql import (
    LABELLED_IMAGES,
    MODELS,
    IMAGES,
    SCORED,
    backward,
    forward,
    forward_saved_models,
)

_BY_NODE = """
by_node AS (
    SELECT id, layer, unnest(range(len(a)))::INT AS node, unnest(a) AS activation FROM activations WHERE layer > 0)"""

HIDDEN_UNIT_STATISTICS = f"""
WITH {IMAGES}, {forward_saved_models("digits_deep")}, {_BY_NODE}
SELECT layer, node, avg(activation) AS mean_activation, stddev_pop(activation) AS std_activation,
       min(activation) AS min_activation, max(activation) AS max_activation,
       count(*) FILTER (activation < 0.05) AS low_count, count(*) FILTER (activation > 0.95) AS high_count
FROM by_node WHERE layer < 3 GROUP BY layer, node"""

HIDDEN_UNIT_CORRELATION = f"""
WITH {IMAGES}, {forward_saved_models("digits_main")}, {_BY_NODE},
found AS (
    SELECT x.node AS node_a, y.node AS node_b, corr(x.activation, y.activation) AS r
    FROM by_node x JOIN by_node y USING (id, layer) WHERE layer = 1 AND x.node < y.node GROUP BY ALL)
SELECT node_a, node_b, if(isfinite(r), r, NULL) AS correlation
FROM (SELECT node::INT AS node_a, unnest(range(node + 1, 100))::INT AS node_b FROM range(100) first_nodes(node))
LEFT JOIN found USING (node_a, node_b)"""

HIDDEN_UNIT_ABLATION = f"""
WITH {SCORED_IMAGES}, {_BY_NODE},
silenced_outputs AS (
    SELECT id, node, dst, 1 / (1 + exp(activation * weight - sums[dst + 1])) AS output
    FROM by_node JOIN layer_2 USING (id)
    JOIN model_weights w ON w.model_name = layer_2.model_name AND w.layer = 2 AND w.src = node
    WHERE by_node.layer = 1),
silenced AS (
    SELECT id, node, sum((output - (dst = label)::INT) ** 2) AS row_error, min((-output, dst))[2] AS new_class
    FROM silenced_outputs JOIN scored USING (id) GROUP BY id, node)
SELECT node, avg(row_error) AS error_rate, avg((new_class = label)::INT) AS accuracy,
       count(*) FILTER (new_class != predicted_class) AS changed, avg(squared_error) AS base_error_rate
FROM silenced JOIN scored USING (id) GROUP BY node"""

TOP_ACTIVATING_IMAGES = f"""
WITH {IMAGES}, {forward_saved_models("digits_main")}, {_BY_NODE}
SELECT node, (row_number() OVER (PARTITION BY node ORDER BY round(activation, 9) DESC, id))::INT AS place,
       id AS image_id, activation
FROM by_node WHERE layer = 1 QUALIFY place <= 10"""

PIXEL_SALIENCY = f"""
WITH {LABELLED_IMAGES}, {forward_saved_models("digits_main")}, {backward(2, output_slope="target[i]")}
SELECT label, src AS pixel_no, avg(slope) AS mean_slope, avg(abs(slope)) AS mean_abs_slope
FROM (SELECT label, src, list_dot_product(d, outgoing) AS slope
      FROM delta_1 JOIN examples USING (id) JOIN senders USING (model_name, layer))
GROUP BY label, src"""

PRUNED_MODEL_ERROR = f"""
WITH {LABELLED_IMAGES}, {MODELS},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY layer, is_bias ORDER BY abs(weight), pos) AS place,
           count(*) OVER (PARTITION BY layer, is_bias) AS peers
    FROM model_weights WHERE model_name = 'digits_main'),
pruned AS (
    SELECT share AS model_name, layer, src, dst, NOT is_bias AND place <= peers * share // 100 AS chosen,
           if(chosen, 0, weight) AS weight
    FROM (SELECT *, unnest([0, 25, 50, 75, 90]) AS share FROM ranked)),
{forward("SELECT id, unnest([0, 25, 50, 75, 90]) AS model_name, features FROM examples", "pruned", 2)}, {SCORED}
SELECT model_name AS pruned_percent, pruned_weights, avg(squared_error) AS error_rate, avg(is_right::INT) AS accuracy
FROM (SELECT model_name, count(*) FILTER (chosen) AS pruned_weights FROM pruned GROUP BY 1)
LEFT JOIN scored USING (model_name) GROUP BY ALL"""
