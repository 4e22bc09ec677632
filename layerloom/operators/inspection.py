"""What a network's nodes do over a whole table. Each operator reads the table once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    desc,
    expr,
    get,
    lit,
    posexplode,
    row_number,
    sqrt,
    stddev_pop,
    when,
)

from layerloom.batches import FEATURES, TARGET, VectorColumn, to_vector_lists
from layerloom.network import Network, row_errors, sigmoid_inplace
from layerloom.operators.batchwise import reduce_rows, map_rows
from layerloom.session import broadcast_networks

# A node whose spread is below this share of its level varies by rounding only.
_ROUNDING_TOLERANCE = 1e-14
_RANKING_DECIMALS = 9


def node_statistics(
    frame: DataFrame,
    network: Network,
    inputs: VectorColumn = FEATURES,
    low: float = 0.05,
    high: float = 0.95,
) -> DataFrame:
    """Per hidden layer and node, how its activation is spread and how often it is nearly off or saturated."""
    _require_hidden_layer(network, 1)

    def compute(given, network):
        return to_vector_lists(network.activations(given)[1:])

    hidden = map_rows(
        frame,
        [network.up_to(network.depth - 1)],
        [inputs],
        compute,
        "array<array<double>>",
    )
    layers = frame.select(posexplode(hidden).alias("at", "nodes"))
    nodes = layers.select(
        (col("at") + 1).alias("layer"), posexplode("nodes").alias("node", "activation")
    )
    activation = col("activation")
    return nodes.groupBy("layer", "node").agg(
        avg(activation).alias("mean_activation"),
        stddev_pop(activation).alias("std_activation"),
        F.min(activation).alias("min_activation"),
        F.max(activation).alias("max_activation"),
        count_if(activation < low).alias("low_count"),
        count_if(activation > high).alias("high_count"),
    )


def node_correlations(
    frame: DataFrame, network: Network, layer: int = 1, inputs: VectorColumn = FEATURES
) -> DataFrame:
    """The Pearson correlation of every two nodes of a layer; null for a constant node or fewer than two rows.

    Each task contributes one matrix of co-moments about its own means. Pooling those, and not raw sums of
    products, stays accurate for nodes that hardly move.
    """
    shared = broadcast_networks(frame.sparkSession, [network.up_to(layer)])
    partials = frame.select(inputs.of(frame)).mapInArrow(
        partial(_co_moments, shared, inputs),
        "node_a int, node_b int, n bigint, mean_a double, mean_b double, aa double, ab double, bb double",
    )
    n = col("n")
    pair = Window.partitionBy("node_a", "node_b")
    offsets = {
        f"off_{node}": col(f"mean_{node}")
        - F.sum(n * col(f"mean_{node}")).over(pair) / F.sum(n).over(pair)
        for node in "ab"
    }

    def covariance(one: str, other: str) -> Column:
        return F.sum(
            col(one + other) + n * col(f"off_{one}") * col(f"off_{other}")
        ) / F.sum(n)

    def spread(node: str) -> Column:
        deviation = sqrt(covariance(node, node))
        return when(deviation > _ROUNDING_TOLERANCE * F.max(f"mean_{node}"), deviation)

    ratio = covariance("a", "b") / spread("a") / spread("b")
    pooled = (
        partials.withColumns(offsets)
        .groupBy("node_a", "node_b")
        .agg(ratio.alias("ratio"))
    )
    every_pair = frame.sparkSession.range(1, network.topology[layer]).selectExpr(
        "explode(sequence(0, int(id) - 1)) AS node_a", "int(id) AS node_b"
    )
    return every_pair.join(pooled, ["node_a", "node_b"], "left").selectExpr(
        "node_a", "node_b", "if(abs(ratio) > 1, sign(ratio), ratio) AS correlation"
    )


def node_ablation(
    examples: DataFrame,
    network: Network,
    layer: int = 1,
    inputs: VectorColumn = FEATURES,
) -> DataFrame:
    """Error and accuracy with each node of a hidden layer silenced in turn, and how many classes changed.

    The layers up to the silenced one are computed once; each node's share is then taken out of the next sums.
    """
    _require_hidden_layer(network, layer)

    def compute(given, wanted, network):
        hidden = network.up_to(layer).outputs(given)
        following, *later = (
            network.layer(number) for number in range(layer + 1, network.depth + 1)
        )
        sums = following.first_sums(hidden)
        labels = wanted.argmax(axis=1)

        def judge(sums):
            outputs = sigmoid_inplace(sums)
            for step in later:
                outputs = step.outputs(outputs)
            return row_errors(outputs, wanted).sum(), outputs.argmax(axis=1)

        base_error, base_classes = judge(sums.copy())
        figures = []
        for activations, outgoing in zip(hidden.T, following.blocks()[0]):
            error, classes = judge(sums - activations[:, None] * outgoing)
            figures.append(
                (
                    error,
                    (classes == labels).sum(),
                    (classes != base_classes).sum(),
                    base_error,
                )
            )
        return np.array(figures).T

    reducers = dict.fromkeys(["error", "correct", "changed", "base_error"], "sum")
    return reduce_rows(
        examples, [network], [inputs, TARGET], compute, reducers
    ).selectExpr(
        "int(cell) AS node",
        "error / n AS error_rate",
        "correct / n AS accuracy",
        "bigint(changed) AS changed",
        "base_error / n AS base_error_rate",
    )


def top_activations(
    frame: DataFrame,
    network: Network,
    key: str,
    count: int,
    layer: int = 1,
    inputs: VectorColumn = FEATURES,
) -> DataFrame:
    """Per node, the ``count`` rows that excite it most (to 9 decimals; then by lowest integer ``key``).

    Each task keeps only its own leaders, so the shuffle holds ``count`` rows per node and task.
    """
    shared = broadcast_networks(frame.sparkSession, [network.up_to(layer)])
    input_width = network.topology[0]
    width = network.topology[layer]

    def leaders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = np.empty((width, 0), np.int64)
        values = np.empty((width, 0))
        for batch in batches:
            found = shared.value[0].outputs(inputs.matrix(batch[1], input_width)).T
            keys = np.hstack([keys, np.broadcast_to(batch[0].to_numpy(), found.shape)])
            values = np.hstack([values, found])
            best = np.lexsort([keys, -values.round(_RANKING_DECIMALS)])[:, :count]
            keys = np.take_along_axis(keys, best, 1)
            values = np.take_along_axis(values, best, 1)
        nodes = np.arange(width, dtype=np.int32).repeat(keys.shape[1])
        columns = [
            nodes,
            keys.ravel(),
            values.ravel(),
            values.round(_RANKING_DECIMALS).ravel(),
        ]
        yield pa.record_batch(columns, ["node", key, "activation", "rounded"])

    candidates = frame.select(key, inputs.of(frame)).mapInArrow(
        leaders, f"node int, `{key}` bigint, activation double, rounded double"
    )
    place = row_number().over(Window.partitionBy("node").orderBy(desc("rounded"), key))
    return candidates.select("node", place.alias("place"), key, "activation").filter(
        col("place") <= count
    )


def input_saliency(
    examples: DataFrame, network: Network, inputs: VectorColumn = FEATURES
) -> DataFrame:
    """Per ``label`` and ``input_no``, the mean and mean absolute derivative of the label's output by that input."""
    width = network.topology[0]

    def compute(given, one_hot, network):
        first_deltas = network.deltas(network.activations(given), one_hot)[0]
        slopes = first_deltas @ network.blocks()[0][:-1].T
        return (
            (one_hot.T @ slopes).ravel(),
            (one_hot.T @ np.abs(slopes)).ravel(),
            one_hot.sum(axis=0).repeat(width),
        )

    reducers = dict.fromkeys(["slopes", "sizes", "members"], "sum")
    return (
        reduce_rows(examples, [network], [inputs, TARGET], compute, reducers)
        .filter("members > 0")
        .selectExpr(
            f"int(cell div {width}) AS label",
            f"int(cell % {width}) AS input_no",
            "slopes / members AS mean_slope",
            "sizes / members AS mean_abs_slope",
        )
    )


def adversarial_errors(
    examples: DataFrame,
    network: Network,
    strengths: Sequence[float],
    inputs: VectorColumn = FEATURES,
) -> DataFrame:
    """Per ``strength`` and ``label``, the error after nudging every input the way that raises its row's error.

    This is the fast gradient sign method (Goodfellow et al., 2015). Strengths are in the column's own units,
    and inputs stay within 0 and its divisor. ``fooled`` counts the rows that were right before and are not after.
    """

    def compute(given, one_hot, network):
        layers = network.activations(given)
        labels = one_hot.argmax(axis=1)
        slopes = (
            network.deltas(layers, layers[-1] - one_hot)[0] @ network.blocks()[0][:-1].T
        )
        nudge = np.sign(slopes) / inputs.divisor
        outputs = np.stack(
            [
                network.outputs((given + strength * nudge).clip(0, 1))
                for strength in strengths
            ]
        )
        right = outputs.argmax(axis=2) == labels
        figures = (
            np.ones_like(right),
            row_errors(outputs, one_hot),
            right,
            ~right & (layers[-1].argmax(1) == labels),
        )
        return [(figure @ one_hot).ravel() for figure in figures]

    classes = network.topology[-1]
    reducers = dict.fromkeys(["members", "error", "right", "fooled"], "sum")
    return (
        reduce_rows(examples, [network], [inputs, TARGET], compute, reducers)
        .filter("members > 0")
        .select(
            get(lit(list(strengths)), expr(f"int(cell div {classes})")).alias(
                "strength"
            ),
            (col("cell") % classes).cast("int").alias("label"),
            col("members").cast("bigint").alias("n"),
            (col("error") / col("members")).alias("error_rate"),
            (col("right") / col("members")).alias("accuracy"),
            col("fooled").cast("bigint").alias("fooled"),
        )
    )


def _co_moments(
    shared: Broadcast, inputs: VectorColumn, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """A partition's means and co-moments per pair of outputs, summed as distances from its first row."""
    network: Network = shared.value[0]
    rows, sums, products = 0, 0.0, 0.0
    for batch in batches:
        outputs = network.outputs(inputs.matrix(batch[0], network.topology[0]))
        if not rows:
            origin = outputs[0].copy()
        outputs -= origin
        rows = rows + len(outputs)
        sums = sums + outputs.sum(axis=0)
        products = products + outputs.T @ outputs
    if rows:
        means = origin + sums / rows
        moments = products - np.outer(sums, sums) / rows
        a, b = (nodes.astype(np.int32) for nodes in np.triu_indices(len(means), 1))
        pairs = {
            "node_a": a,
            "node_b": b,
            "n": np.full(len(a), rows),
            "mean_a": means[a],
            "mean_b": means[b],
        }
        yield pa.record_batch(
            {**pairs, "aa": moments[a, a], "ab": moments[a, b], "bb": moments[b, b]}
        )


def _require_hidden_layer(network: Network, layer: int) -> None:
    if not 1 <= layer < network.depth:
        raise ValueError(f"layer {layer} is not a hidden layer of {network}")
