"""DuckDB SQL equivalents of the single-pass loss and gradient queries."""

from layerloom.plans.inputs_sql import (
    LABELLED_IMAGES,
    MODELS,
    TRAINING_IMAGES,
    backward,
    finite,
    forward,
    squared_error,
    forward_saved_models,
)
from layerloom.plans.preparation_sql import UNPACK_EXAMPLES

BACKPROP_DELTAS = f"""
WITH {LABELLED_IMAGES}, {forward_saved_models("digits_deep")}, {backward(3)}
SELECT id AS image_id, layer, d AS deltas FROM deltas"""

EXAMPLE_GRADIENTS = f"""
WITH examples AS (
    SELECT example_id AS id, features, target FROM vector_examples
    WHERE task = 'response' AND len(features) = 6 AND {finite("features")}
      AND len(target) = 3 AND len(list_filter(target, lambda t: t BETWEEN 0 AND 1)) = 3),
{forward_saved_models("response_start")}, {backward(2)},
rolled AS (
    SELECT deltas.id, list(if(is_bias, 1, a[src + 1]) * d[dst + 1] ORDER BY pos) AS gradient
    FROM deltas JOIN model_weights USING (model_name, layer)
    JOIN activations below ON below.id = deltas.id AND below.layer = deltas.layer - 1
    GROUP BY deltas.id)
SELECT id AS example_id, {squared_error("prediction", "target")} / 2 AS row_loss, gradient
FROM examples JOIN outputs USING (id) JOIN rolled USING (id)"""

DATASET_LOSS = f"""
WITH {MODELS},
fitting AS (
    SELECT packed_id AS id, model_name, features, target
    FROM ({UNPACK_EXAMPLES}) JOIN sound_models ON len(features) = topology[1] AND len(target) = topology[-1]),
{forward("FROM fitting")},
losses AS (
    SELECT model_name, {squared_error("prediction", "target")} / 2 AS loss
    FROM fitting JOIN outputs USING (id, model_name))
SELECT model_name, count(loss) AS n, sum(loss) AS total_loss, avg(loss) AS mean_loss
FROM sound_models LEFT JOIN losses USING (model_name) GROUP BY model_name"""

BATCH_GRADIENT = f"""
WITH {TRAINING_IMAGES}, {forward_saved_models("digits_main")}, {backward(2)}
SELECT pos, w.layer, w.src, w.dst, gradient FROM model_weights w JOIN gradients USING (model_name, layer, src, dst)"""

GRADIENT_STEP = f"""
WITH {TRAINING_IMAGES}, {forward_saved_models("digits_small")}, {backward(2)}
SELECT pos, w.layer, w.src, w.dst, weight AS old_weight, weight - 0.5 * coalesce(gradient, 0) AS new_weight
FROM model_weights w LEFT JOIN gradients USING (model_name, layer, src, dst) WHERE model_name = 'digits_small'"""

GRADIENT_NORMS_BY_LAYER = f"""
WITH {TRAINING_IMAGES}, {forward_saved_models("digits_deep")}, {backward(3)},
row_norms AS (
    SELECT deltas.layer, sqrt((list_dot_product(a, a) + 1) * list_dot_product(d, d)) AS norm
    FROM deltas JOIN activations below ON below.id = deltas.id AND below.layer = deltas.layer - 1),
layer_norms AS (
    SELECT layer, sqrt(sum(weight ** 2)) AS weight_norm, sqrt(sum(gradient ** 2)) AS batch_norm
    FROM model_weights JOIN gradients USING (model_name, layer, src, dst) GROUP BY layer)
SELECT layer, weight_norm, avg(norm) AS mean_row_norm, max(norm) AS max_row_norm, batch_norm
FROM layer_norms JOIN row_norms USING (layer) GROUP BY ALL"""
