"""Backpropagation over a DataFrame. A row's loss is half its squared error, with no regularization term."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    element_at,
    least,
    lit,
    posexplode,
    sqrt,
)
from pyspark.sql.types import StructType

from layerloom.batches import (
    FEATURES,
    TARGET,
    VectorColumn,
    select_vectors,
    to_vector_lists,
    to_vectors,
)
from layerloom.functions.draws import uniform_draw
from layerloom.functions.topology import parameter_coordinates
from layerloom.network import Network, summed_gradient
from layerloom.operators.batchwise import reduce_rows, map_rows
from layerloom.session import broadcast_networks

_GRADIENT_BATCH_VALUES = 2**18


def layer_deltas(
    examples: DataFrame, network: Network, inputs: VectorColumn = FEATURES
) -> DataFrame:
    """Return ``deltas`` per example and ``layer``: the row loss's derivatives with respect to the pre-activations."""

    def compute_deltas(features, targets, network):
        activations = network.activations(features)
        return to_vector_lists(network.deltas(activations, activations[-1] - targets))

    deltas = map_rows(
        examples, [network], [inputs, TARGET], compute_deltas, "array<array<double>>"
    )
    return examples.select("*", posexplode(deltas).alias("layer", "deltas")).withColumn(
        "layer", col("layer") + 1
    )


def row_gradients(
    examples: DataFrame, network: Network, key: str, inputs: VectorColumn = FEATURES
) -> DataFrame:
    """Return each example's ``key``, ``row_loss`` and ``gradient`` in the flat weight layout.

    Each output row is as large as the network, so rows are emitted in batches of a few megabytes.
    """
    networks_bc = broadcast_networks(examples.sparkSession, [network])
    input_width, *_, output_width = network.topology
    chunk_size = math.ceil(_GRADIENT_BATCH_VALUES / network.weights.size)

    def compute_gradients(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, batch.num_rows, chunk_size)
        ):
            features = inputs.matrix(chunk[inputs.name], input_width)
            targets = TARGET.matrix(chunk[TARGET.name], output_width)
            # The extra axis makes each row a batch of one, which yields per-row losses and gradients.
            losses, gradients = networks_bc.value[0].total_loss_and_gradient(
                features[:, None], targets[:, None]
            )
            yield pa.record_batch(
                {key: chunk[key], "row_loss": losses, "gradient": to_vectors(gradients)}
            )

    schema = StructType(
        [
            examples.schema[key],
            *StructType.fromDDL("row_loss double, gradient array<double>"),
        ]
    )
    return examples.select(key, *select_vectors(examples, inputs, TARGET)).mapInArrow(
        compute_gradients, schema
    )


def mean_gradient(
    examples: DataFrame, network: Network, inputs: VectorColumn = FEATURES
) -> DataFrame:
    """Return the full-batch gradient as ``pos``, row count ``n`` and ``gradient``. Empty input yields no rows."""

    def sum_gradients(features, targets, network):
        return [network.total_loss_and_gradient(features, targets)[1]]

    totals_df = reduce_rows(
        examples, [network], [inputs, TARGET], sum_gradients, {"total": "sum"}
    )
    return totals_df.select(
        col("cell").alias("pos"), "n", (col("total") / col("n")).alias("gradient")
    )


def gradient_table(
    examples: DataFrame, network: Network, inputs: VectorColumn = FEATURES
) -> DataFrame:
    """Return the full-batch gradient with the key columns of a weight table."""
    gradient_df = mean_gradient(examples, network, inputs).withColumn(
        "place", parameter_coordinates("pos", network.topology)
    )
    return gradient_df.select("pos", "place.*", "gradient")


def sample_gradient(
    examples: DataFrame, network: Network, key: str, fraction: float, seed: int = 0
) -> DataFrame:
    """Estimate the gradient from a sample of the examples.

    Returns ``pos``, ``n``, ``sample_rows`` and ``gradient`` (null if the sample is empty). Sampling hashes
    ``key``, so it is deterministic across runs and retries. Only sampled rows leave the JVM.
    """
    estimate_df = mean_gradient(
        examples.filter(uniform_draw(seed, key) < fraction), network
    )
    positions_df = examples.sparkSession.range(network.weights.size).toDF("pos")
    return positions_df.join(estimate_df, "pos", "left").select(
        "pos",
        examples.select(count("*")).scalar().alias("n"),
        coalesce(estimate_df["n"], lit(0)).alias("sample_rows"),
        "gradient",
    )


def layer_norms(
    examples: DataFrame, network: Network, inputs: VectorColumn = FEATURES
) -> DataFrame:
    """Compute each layer's weight norm, mean and max per-row gradient norm, and mean gradient's norm in one pass.

    A row's layer gradient is an outer product, so its norm is a product of two norms and the gradient
    itself is never materialized.
    """

    def compute_gradient_stats(features, targets, network):
        activations = network.activations(features)
        deltas = network.deltas(activations, activations[-1] - targets)
        layers = zip(activations, deltas)
        norms = np.sqrt(
            [
                (np.vecdot(layer_in, layer_in) + 1) * np.vecdot(delta, delta)
                for layer_in, delta in layers
            ]
        )
        sizes = [block.size for block in network.blocks()]
        return (
            summed_gradient(activations, deltas),
            norms.sum(axis=1).repeat(sizes),
            norms.max(axis=1).repeat(sizes),
        )

    reducers = {"gradient": "sum", "row_norms": "sum", "row_norm": "max"}
    stats_df = reduce_rows(
        examples, [network], [inputs, TARGET], compute_gradient_stats, reducers
    )
    norms_df = stats_df.groupBy(
        parameter_coordinates("cell", network.topology)["layer"].alias("layer")
    ).agg(
        F.max(col("row_norms") / col("n")).alias("mean_row_norm"),
        F.max("row_norm").alias("max_row_norm"),
        sqrt(F.sum((col("gradient") / col("n")) ** 2)).alias("batch_norm"),
    )
    weight_norms = lit([np.linalg.norm(block).item() for block in network.blocks()])
    return norms_df.select(
        "layer",
        element_at(weight_norms, col("layer")).alias("weight_norm"),
        "mean_row_norm",
        "max_row_norm",
        # These are equal when all row gradients align; clamp so rounding cannot make the batch norm larger.
        least("batch_norm", "mean_row_norm").alias("batch_norm"),
    )
