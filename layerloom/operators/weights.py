"""Generate, validate, explode, collect and update the weights of any number of models using only Spark SQL.

A *flat model* is a row with a ``topology`` and its ``weights``. A *weight table* has one row per parameter:
``layer`` is 1-based, ``src`` and ``dst`` are 0-based, a bias has ``src`` equal to the layer's input width,
and ``pos`` is the index in the flat weight array. ``keys`` names the columns that identify a model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_and,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    posexplode,
    raise_error,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from layerloom.functions import topology as T
from layerloom.functions.vectors import all_finite, holds

VALID_VERDICT = "sound"


def validate_model_sizes(models_df: DataFrame) -> DataFrame:
    """Validate each model's weights against its topology; add ``expected_count``, ``actual_count`` and ``verdict``."""
    expected = col("expected_count")
    actual = col("actual_count")
    counts = {
        "expected_count": T.parameter_count("topology"),
        "actual_count": array_size("weights").cast("bigint"),
    }
    return models_df.withColumns(counts).withColumn(
        "verdict",
        when(~T.is_valid_topology("topology"), "bad_topology")
        .when(~holds(actual >= expected), "too_few")
        .when(actual > expected, "too_many")
        .when(~all_finite("weights"), "not_finite")
        .otherwise(VALID_VERDICT),
    )


def sound_models(models_df: DataFrame) -> DataFrame:
    """Return the flat models with a valid topology and exactly one finite weight per parameter."""
    return models_df.filter(
        (array_size("weights") == T.parameter_count("topology")) & all_finite("weights")
    )


def parameter_positions(
    topologies_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return ``pos``, ``layer``, ``src``, ``dst`` and ``input_width`` for every parameter of each valid topology."""
    layers_df = topologies_df.filter(T.is_valid_topology("topology")).select(
        *keys, inline(T.layer_shapes("topology"))
    )
    sources_df = layers_df.withColumn("src", explode(sequence(lit(0), "input_width")))
    positions_df = sources_df.withColumn(
        "dst", explode(sequence(lit(0), col("output_width") - 1))
    )
    pos = (
        col("first_pos") + col("src").cast("bigint") * col("output_width") + col("dst")
    )
    return positions_df.select(
        *keys, pos.alias("pos"), "layer", "src", "dst", "input_width"
    )


def random_weights(
    topologies_df: DataFrame, keys: Sequence[str], seed: Column
) -> DataFrame:
    """Initialize a weight table with fan-in-scaled uniform weights that depend only on the topology and seed."""
    positions_df = parameter_positions(
        topologies_df.withColumn("_seed", seed), [*keys, "_seed"]
    )
    weight = T.initial_weight("_seed", "pos", "input_width")
    return positions_df.select(
        *keys, "pos", "layer", "src", "dst", weight.alias("weight")
    )


def layer_weights(
    models_df: DataFrame, keys: Sequence[str], layer: int | None = None
) -> DataFrame:
    """Return the widths, ``layer_weights`` (weights, then biases) and ``biases`` per valid model and layer.

    If ``layer`` is set, only that layer is returned, and the query fails if a model has no such layer.
    """
    shapes = T.layer_shapes("topology")
    if layer is not None:
        if layer < 1:
            raise ValueError(f"layer {layer} is out of range: weights begin at layer 1")
        range_error = raise_error(
            f"layer {layer} is out of range: it lies beyond a model's last layer"
        )
        shapes = when(
            array_size("topology") > layer, F.slice(shapes, layer, 1)
        ).otherwise(range_error)
    layers_df = sound_models(models_df).select(*keys, "weights", inline(shapes))
    start = col("first_pos").cast("int") + 1
    width = col("output_width")
    matrix_size = col("input_width") * width
    return layers_df.withColumns(
        {
            "layer_weights": F.slice("weights", start, matrix_size + width),
            "biases": F.slice("weights", start + matrix_size, width),
        }
    ).drop("weights")


def explode_weights(models_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode the valid flat models into a weight table with an ``is_bias`` column."""
    shape_cols = ["layer", "input_width", "output_width", "first_pos"]
    df = layer_weights(models_df, keys).select(
        *keys, *shape_cols, posexplode("layer_weights").alias("at", "weight")
    )
    src = expr("at div output_width").cast("int")
    return df.select(
        *keys,
        (col("first_pos") + col("at")).alias("pos"),
        "layer",
        src.alias("src"),
        (col("at") % col("output_width")).alias("dst"),
        (src == col("input_width")).alias("is_bias"),
        "weight",
    )


def audit_weights(
    topologies_df: DataFrame, weights_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Reconcile each model's deduplicated weight rows with the parameter positions of its topology."""
    has_valid_position = _has_valid_position()
    deduplicated_df = weights_df.dropDuplicates([*keys, "layer", "src", "dst"])
    counts_df = (
        deduplicated_df.join(_with_expected_count(topologies_df, keys), list(keys))
        .groupBy(*keys)
        .agg(
            count_if(has_valid_position).alias("placed_count"),
            count_if(~has_valid_position).alias("stray_count"),
            count_if(has_valid_position & ~_has_finite_weight()).alias(
                "not_finite_count"
            ),
        )
    )
    count_cols = ["expected_count", "placed_count", "stray_count", "not_finite_count"]
    expected, matched, unmatched, non_finite = map(col, count_cols)
    return (
        _with_expected_count(topologies_df, keys)
        .join(counts_df, list(keys), "left")
        .fillna(0, count_cols)
        .select(
            *keys,
            expected,
            (expected - matched).alias("missing_count"),
            unmatched,
            non_finite,
            (
                (expected > 0) & (matched == expected) & (unmatched + non_finite == 0)
            ).alias("complete"),
        )
    )


def collect_weights(
    topologies_df: DataFrame, weights_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add flat ``weights``, keeping only models whose weight rows are all finite and match the topology exactly.

    Duplicate and out-of-range rows are never collected, so each group is bounded by the size of its model.
    """
    is_valid = _has_valid_position() & _has_finite_weight()
    joined_df = weights_df.select(*keys, "layer", "src", "dst", "weight").join(
        topologies_df.withColumn("expected_count", T.parameter_count("topology")),
        list(keys),
    )
    collected_df = joined_df.groupBy(*topologies_df.columns, "expected_count").agg(
        collect_set(when(is_valid, struct("layer", "src", "dst", "weight"))).alias(
            "parameters"
        ),
        bool_and(is_valid).alias("clean"),
    )
    complete_df = collected_df.filter(
        col("clean") & (array_size("parameters") == col("expected_count"))
    )
    return complete_df.select(
        *topologies_df.columns, sort_array("parameters")["weight"].alias("weights")
    )


def apply_gradient_step(
    weights_df: DataFrame, gradient_df: DataFrame, step_size: float
) -> DataFrame:
    """Apply one fixed-size gradient step, keeping ``old_weight``. Weights without a gradient are unchanged."""
    joined_df = weights_df.join(gradient_df.select("pos", "gradient"), "pos", "left")
    updated_weight = col("weight") - step_size * coalesce("gradient", lit(0.0))
    return joined_df.withColumns(
        {"old_weight": col("weight"), "weight": updated_weight}
    ).drop("gradient")


def prune_weights(
    models_df: DataFrame, keys: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Return a flat model per ``pruned_percent``, zeroing that percentage of each layer's lowest-magnitude weights.

    Biases are never pruned, and ties are broken by lowest position. ``pruned_weights`` is the number pruned.
    Weights are ranked only once, regardless of how many percentages are requested.
    """
    window = Window.partitionBy(*keys, "layer", "is_bias")
    pct = (
        100
        * row_number().over(window.orderBy(F.abs("weight"), "pos")).cast("bigint")
        / count("*").over(window)
    )
    prune_threshold = when(col("is_bias"), float("inf")).otherwise(pct)
    ranked_df = (
        explode_weights(models_df, keys)
        .withColumn("pruned_from", prune_threshold)
        .groupBy(*keys)
        .agg(
            sort_array(collect_list(struct("pos", "weight", "pruned_from"))).alias(
                "ranked"
            )
        )
    )
    percent = col("pruned_percent")
    return (
        ranked_df.join(models_df.select(*keys, "topology"), list(keys))
        .withColumn("pruned_percent", explode(lit(list(percents))))
        .select(
            *keys,
            percent,
            array_size(F.filter("ranked", lambda p: p.pruned_from <= percent))
            .cast("bigint")
            .alias("pruned_weights"),
            "topology",
            transform(
                "ranked",
                lambda p: when(p.pruned_from <= percent, 0.0).otherwise(p.weight),
            ).alias("weights"),
        )
    )


def _with_expected_count(topologies_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return topologies_df.select(
        *keys, "topology", T.parameter_count("topology").alias("expected_count")
    )


def _has_valid_position() -> Column:
    return isnotnull("expected_count") & T.is_parameter(
        "topology", col("layer"), col("src"), col("dst")
    )


def _has_finite_weight() -> Column:
    return holds(F.abs("weight") < float("inf"))
