"""DuckDB reference SQL for the preparation queries."""

from layerloom.plans.inputs_sql import SCANS, finite, one_hot, parameter_offset

TASK_WIDTHS = """
filled AS (SELECT * FROM vector_examples WHERE len(features) > 0 AND len(target) > 0),
task_widths AS (
    SELECT task, arg_min(len(features), example_id)::INT AS inputs, arg_min(len(target), example_id)::INT AS outputs
    FROM filled GROUP BY task)"""

VALIDATE_TRAINING_EXAMPLES = f"""
WITH usual AS (
    SELECT task, len(features) AS inputs, len(target) AS outputs
    FROM vector_examples WHERE len(features) > 0 AND len(target) > 0 GROUP BY task, inputs, outputs
    QUALIFY row_number() OVER (PARTITION BY task ORDER BY count(*) DESC, inputs, outputs) = 1)
SELECT task, CASE
        WHEN NOT coalesce(len(features) > 0 AND len(target) > 0, false) THEN 'missing'
        WHEN len(features) != inputs OR len(target) != outputs THEN 'width'
        WHEN NOT ({finite("features")} AND {finite("target")}) THEN 'not_finite'
        WHEN list_min(target) < 0 OR list_max(target) > 1 THEN 'range'
        ELSE 'good' END AS verdict,
    count(*) AS n, min(example_id) AS first_example_id
FROM vector_examples LEFT JOIN usual USING (task) GROUP BY task, verdict"""

INFER_TOPOLOGY = f"""
WITH {TASK_WIDTHS},
tasks AS (
    SELECT task, inputs, outputs, count(*) AS n,
           count(*) FILTER (len(features) != inputs OR len(target) != outputs) AS other_width_rows
    FROM filled JOIN task_widths USING (task) GROUP BY ALL),
shapes AS (
    SELECT *, unnest([[inputs, outputs], [inputs, 100, outputs], [inputs, 32, 16, outputs]]) AS topology FROM tasks)
SELECT task, (len(topology) - 2)::INT AS hidden_layers, topology,
       {parameter_offset("len(topology)")} AS parameter_count, n, other_width_rows
FROM shapes"""

PACK_EXAMPLES = f"""
SELECT example_id, len(features)::INT AS input_size, features || target AS packed
FROM vector_examples WHERE len(features) > 0 AND len(target) > 0 AND {finite("features")} AND {finite("target")}"""

UNPACK_EXAMPLES = f"""
SELECT DISTINCT ON (packed_id) packed_id, packed[:input_size] AS features, packed[input_size + 1:] AS target
FROM packed_examples WHERE {finite("packed")} AND input_size BETWEEN 1 AND len(packed) - 1"""

DENSIFY_VECTORS = f"""
WITH {SCANS}
SELECT scan_id, sound, features, len(list_filter(features, lambda v: v != 0))::INT AS nonzeros FROM dense_scans"""

PAIR_FEATURES_WITH_TARGETS = f"""
WITH {SCANS},
latest AS (
    SELECT scan_id, label FROM scan_labels WHERE label BETWEEN 0 AND 9
    QUALIFY row_number() OVER (PARTITION BY scan_id ORDER BY labelled_at DESC, label DESC) = 1)
SELECT scan_id, label, features, {one_hot("label")} AS target FROM examples JOIN latest ON scan_id = id"""
