"""DuckDB reference SQL for the model queries."""

from layerloom.plans.inputs_sql import (
    IS_VALID_TOPOLOGY,
    MODELS,
    SITE_MODELS,
    finite,
    forward,
    parameter_offset,
    parameter_positions,
)
from layerloom.plans.preparation_sql import TASK_WIDTHS


def _initial_weight(seed: str) -> str:
    uniform_sample = f"('0x' || md5({seed} || ':' || pos)[:8])::BIGINT / 2 ** 32"
    return f"(4.8::DOUBLE * ({uniform_sample}) - 2.4::DOUBLE) / (input_width + 1)"


INIT_WEIGHTS_SEEDED = f"""
SELECT model_id, pos, layer, src, dst, {_initial_weight("model_id")} AS weight FROM {parameter_positions("site_models")}"""

INIT_WEIGHTS_FROM_DATA = f"""
WITH {TASK_WIDTHS}, shapes AS (SELECT task, [inputs, 100, outputs] AS topology FROM task_widths)
SELECT task, pos, layer, src, dst, {_initial_weight("42")} AS weight FROM {parameter_positions("shapes")}"""

CHECK_MODEL_SIZES = f"""
SELECT model_name, CASE WHEN {IS_VALID_TOPOLOGY} THEN {parameter_offset("len(topology)")} END AS expected_count,
    len(weights) AS actual_count, CASE
        WHEN expected_count IS NULL THEN 'bad_topology'
        WHEN actual_count < expected_count THEN 'too_few'
        WHEN actual_count > expected_count THEN 'too_many'
        WHEN NOT {finite("weights")} THEN 'not_finite'
        ELSE 'sound' END AS verdict
FROM flat_models"""

CHECK_WEIGHT_TABLES = f"WITH {SITE_MODELS} SELECT * FROM site_audit"

UNROLL_WEIGHTS = f"WITH {MODELS} SELECT * FROM model_weights"

ROLL_WEIGHTS = (
    f"WITH {SITE_MODELS} SELECT model_id, topology, weights FROM complete_site_models"
)

WEIGHTS_BY_LAYER = f"""
WITH {MODELS}
SELECT model_name, layer, input_width, output_width, layer_weights, layer_weights[-output_width:] AS biases
FROM model_layers"""

SAVE_AND_LOAD_MODELS = f"""
WITH {MODELS},
probes AS (
    SELECT 0 AS id, model_name, list_transform(range(topology[1]), lambda i: 0.5::DOUBLE) AS features
    FROM sound_models),
{forward("FROM probes")}
SELECT model_name, topology, weights, prediction AS probe_output FROM sound_models JOIN outputs USING (model_name)"""

PUBLISH_LATEST_SITE_MODELS = f"""
WITH {SITE_MODELS}
SELECT site_id, model_id, saved_at, topology, weights FROM complete_site_models
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY saved_at DESC, model_id DESC) = 1"""
