"""Shared SQL fragments for the ``*_sql`` modules, which define expected query results in DuckDB SQL.

Those statements are independent reference implementations used by the tests; Spark never runs them.
They require one view per table. Most upper-case names here are lists of common table expressions (CTEs).
"""

DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def finite(values: str) -> str:
    return f"coalesce(len(list_filter({values}, lambda v: isfinite(v))) = len({values}), false)"


def top_class(scores: str) -> str:
    return f"(list_position({scores}, list_max({scores})) - 1)::INT"


def one_hot(label: str) -> str:
    return f"list_transform(range(10), lambda k: (k = {label})::DOUBLE)"


def squared_error(prediction: str, target: str) -> str:
    return (
        f"list_sum(list_transform({prediction}, lambda p, i: (p - {target}[i]) ** 2))"
    )


def utc_date(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def parameter_offset(layer: str) -> str:
    sizes = f"list_transform(range(1, {layer}), lambda l: (topology[l]::BIGINT + 1) * topology[l + 1])"
    return f"coalesce(list_sum({sizes}), 0)::BIGINT"


def topology_layers(models: str) -> str:
    """Build a subquery with one row per layer of each valid topology in ``models``."""
    return f"""(
    SELECT *, topology[layer] AS input_width, topology[layer + 1] AS output_width,
           {parameter_offset("layer")} AS first_pos
    FROM (SELECT *, unnest(range(1, len(topology)))::INT AS layer FROM {models} WHERE {IS_VALID_TOPOLOGY}))"""


def parameter_positions(models: str) -> str:
    """Build a subquery with one row per parameter of each valid topology in ``models``."""
    return f"""(
    SELECT *, first_pos + place AS pos, (place // output_width)::INT AS src, (place % output_width)::INT AS dst
    FROM (SELECT *, unnest(range((input_width + 1) * output_width)) AS place FROM {topology_layers(models)}))"""


IS_VALID_TOPOLOGY = "(len(topology) >= 2 AND len(list_filter(topology, lambda w: w >= 1)) = len(topology))"

MODELS = f"""
sound_models AS (
    SELECT * FROM flat_models
    WHERE {IS_VALID_TOPOLOGY} AND len(weights) = {parameter_offset("len(topology)")} AND {finite("weights")}),
model_layers AS (
    SELECT * EXCLUDE (weights), weights[first_pos + 1 : first_pos + (input_width + 1) * output_width] AS layer_weights
    FROM {topology_layers("sound_models")}),
model_weights AS (
    SELECT model_name, first_pos + place AS pos, layer, (place // output_width)::INT AS src,
           (place % output_width)::INT AS dst, place // output_width = input_width AS is_bias, weight
    FROM (SELECT * EXCLUDE (layer_weights), unnest(layer_weights) AS weight, unnest(range(len(layer_weights))) AS place
          FROM model_layers))"""

SITE_MODELS = f"""
site_rows AS (SELECT DISTINCT * FROM site_weights),
site_audit AS (
    SELECT m.model_id, count(pos) AS expected_count, count(pos) FILTER (stored IS NULL) AS missing_count,
           count(stored) FILTER (pos IS NULL) AS stray_count,
           count(pos) FILTER (stored AND NOT coalesce(isfinite(weight), false)) AS not_finite_count,
           expected_count > 0 AND missing_count + stray_count + not_finite_count = 0 AS complete
    FROM site_models m LEFT JOIN (
        SELECT model_id, pos, stored, weight
        FROM {parameter_positions("site_models")}
        FULL JOIN (SELECT *, true AS stored FROM site_rows) USING (model_id, layer, src, dst)) USING (model_id)
    GROUP BY m.model_id),
complete_site_models AS (
    SELECT * FROM site_models
    JOIN (SELECT model_id, list(weight ORDER BY layer, src, dst) AS weights FROM site_rows GROUP BY 1) USING (model_id)
    WHERE model_id IN (SELECT model_id FROM site_audit WHERE complete))"""

LINES = f"""
judged_lines AS (
    SELECT line_id, folder, file_name, fields, CASE
        WHEN fields = [''] THEN 'empty'
        WHEN len(fields) != 785 THEN 'width'
        WHEN len(list_filter(fields[1:784], lambda f:
            regexp_full_match(f, ' *{DECIMAL} *') AND isfinite(try_cast(f AS DOUBLE)))) != 784 THEN 'pixel'
        WHEN NOT regexp_full_match(fields[785], '[+]?0*[0-9]|-0+') THEN 'label'
        ELSE 'good' END AS verdict
    FROM (SELECT *, string_split(rtrim(line, chr(9)), chr(9)) AS fields FROM digit_lines)),
examples AS (
    SELECT line_id AS id, folder, try_cast(fields[785] AS INT) AS label, {one_hot("label")} AS target,
           list_transform(fields[1:784], lambda f: try_cast(f AS DOUBLE) / 255) AS features
    FROM judged_lines WHERE verdict = 'good')"""

SCANS = f"""
judged_scans AS (
    SELECT *, coalesce(width > 0 AND {finite("vals")} AND CASE
        WHEN indices IS NULL THEN len(vals) = width
        ELSE len(indices) = len(vals) AND len(indices) = len(list_filter(
            indices, lambda x, i: x >= 0 AND x < width AND (i = 1 OR x > indices[i - 1]))) END, false) AS sound
    FROM (SELECT DISTINCT ON (scan_id) scan_id, scanned_at, vec.width, vec.indices, vec.vals FROM scan_feed)),
dense_scans AS (
    SELECT *, CASE WHEN NOT sound THEN NULL WHEN indices IS NULL THEN vals
        ELSE list_transform(range(width), lambda x: coalesce(vals[list_position(indices, x::INT)], 0)) END AS features
    FROM judged_scans),
examples AS (SELECT scan_id AS id, scanned_at, features FROM dense_scans WHERE sound AND width = 784)"""

PREDICTION_LOG = f"""
complete_log AS (
    SELECT DISTINCT ON (log_id) *, {top_class("prediction")} AS predicted_class
    FROM prediction_log WHERE len(prediction) = 10 AND {finite("prediction")}),
judged_log AS (
    SELECT *, {squared_error("prediction", "target")} AS squared_error
    FROM complete_log JOIN (
        SELECT image_id, label, {one_hot("label")} AS target FROM digit_images WHERE label BETWEEN 0 AND 9
    ) USING (image_id))"""


def pictures(condition: str = "true") -> str:
    """Build the ``examples`` CTE from the complete digit images that match ``condition``."""
    return f"""
examples AS (
    SELECT image_id AS id, writer_id, folder, captured_at, label, {one_hot("label")} AS target,
           list_transform(pixels, lambda v: v / 255) AS features
    FROM digit_images WHERE len(pixels) = 784 AND {finite("pixels")} AND {condition})"""


IMAGES = pictures()
LABELLED_IMAGES = pictures("label BETWEEN 0 AND 9")
TRAINING_IMAGES = pictures("label BETWEEN 0 AND 9 AND folder = 'train'")


def forward(input_query: str, weights: str = "model_weights", depth: int = 3) -> str:
    """Build the forward-pass CTEs, including ``activations`` and ``outputs``.

    ``input_query`` must select ``(id, model_name, features)`` rows.
    """
    layer_ctes = "".join(f"""
layer_{layer} AS (
    SELECT id, model_name, {layer} AS layer, list(z ORDER BY dst) AS sums, list(1 / (1 + exp(-z)) ORDER BY dst) AS a
    FROM (SELECT id, model_name, dst, list_dot_product(a, incoming) + bias AS z
          FROM layer_{layer - 1} JOIN nodes USING (model_name) WHERE nodes.layer = {layer})
    GROUP BY id, model_name),""" for layer in range(1, depth + 1))
    return f"""
layer_0 AS MATERIALIZED (SELECT id, model_name, 0 AS layer, NULL::DOUBLE[] AS sums, features AS a FROM ({input_query})),
nodes AS MATERIALIZED (
    SELECT model_name, layer, dst, list(weight ORDER BY src)[:-2] AS incoming, arg_max(weight, src) AS bias
    FROM {weights} GROUP BY ALL),{layer_ctes}
activations AS ({" UNION ALL ".join(f"FROM layer_{layer}" for layer in range(depth + 1))}),
outputs AS (
    SELECT *, {top_class("prediction")} AS predicted_class
    FROM (SELECT id, model_name, arg_max(a, layer) AS prediction FROM activations WHERE layer > 0 GROUP BY ALL))"""


def forward_saved_models(*model_names: str) -> str:
    """Build the ``forward`` CTEs that score every row of ``examples`` with each named saved model."""
    return (
        MODELS
        + ","
        + forward(
            f"SELECT id, unnest({list(model_names)}) AS model_name, features FROM examples"
        )
    )


SCORED = f"""
scored AS (
    SELECT * EXCLUDE (features), {squared_error("prediction", "target")} AS squared_error,
           predicted_class = label AS is_right
    FROM examples JOIN outputs USING (id))"""


def backward(depth: int, output_slope: str = "(v - target[i])") -> str:
    """Build the backpropagation CTEs, including ``deltas`` and the mean ``gradients``.

    These must follow ``forward_saved_models`` for a single model of the given depth.
    """
    delta_ctes = "".join(f"""
delta_{layer} AS (
    SELECT id, model_name, {layer} AS layer,
           list(a[src + 1] * (1 - a[src + 1]) * list_dot_product(d, outgoing) ORDER BY src) AS d
    FROM delta_{layer + 1} JOIN senders USING (model_name, layer) JOIN layer_{layer} USING (id, model_name)
    GROUP BY id, model_name),""" for layer in range(depth - 1, 0, -1))
    return f"""
senders AS (
    SELECT model_name, layer, src, list(weight ORDER BY dst) AS outgoing
    FROM model_weights WHERE NOT is_bias GROUP BY ALL),
delta_{depth} AS (
    SELECT id, model_name, layer, list_transform(a, lambda v, i: {output_slope} * v * (1 - v)) AS d
    FROM layer_{depth} JOIN examples USING (id)),{delta_ctes}
deltas AS ({" UNION ALL ".join(f"FROM delta_{layer}" for layer in range(1, depth + 1))}),
sent AS (
    SELECT model_name, layer + 1 AS layer, src, list(v ORDER BY id) AS by_example
    FROM (SELECT id, model_name, layer, unnest(list_append(a, 1)) AS v, unnest(range(len(a) + 1)) AS src
          FROM activations)
    GROUP BY ALL),
received AS (
    SELECT layer, dst, list(v ORDER BY id) AS by_example
    FROM (SELECT id, layer, unnest(d) AS v, unnest(range(len(d))) AS dst FROM deltas) GROUP BY ALL),
gradients AS MATERIALIZED (
    SELECT model_name, layer, src, dst,
           list_dot_product(sent.by_example, received.by_example) / len(sent.by_example) AS gradient
    FROM sent JOIN received USING (layer))"""
