"""Batch inference operators. Each preserves the input columns, appends its output columns and never shuffles."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, posexplode

from layerloom.batches import (
    FEATURES,
    VectorColumn,
    lengths,
    to_matrix,
    to_struct,
    to_vector_lists,
    to_vectors,
)
from layerloom.functions.vectors import squared_error, top_class
from layerloom.network import Network, count_parameters, row_errors
from layerloom.operators.batchwise import map_rows
from layerloom.session import ship_package


def predict(
    df: DataFrame,
    network: Network,
    inputs: VectorColumn = FEATURES,
    into: str = "prediction",
) -> DataFrame:
    """Add the network's outputs. They are scores within [0, 1] and need not sum to 1."""
    return layer_output(df, network, network.depth, inputs, into)


def classify(
    df: DataFrame, network: Network, inputs: VectorColumn = FEATURES
) -> DataFrame:
    """Add ``prediction`` and ``predicted_class``."""
    return with_predicted_class(predict(df, network, inputs))


def with_predicted_class(scored_df: DataFrame) -> DataFrame:
    return scored_df.withColumn("predicted_class", top_class("prediction"))


def with_squared_error(scored_df: DataFrame) -> DataFrame:
    return scored_df.withColumn("squared_error", squared_error("prediction", "target"))


def layer_output(
    df: DataFrame,
    network: Network,
    layer: int,
    inputs: VectorColumn = FEATURES,
    into: str = "activations",
) -> DataFrame:
    """Add the activations of one layer (0 is the input). Later layers are neither broadcast nor computed."""
    if not 0 <= layer <= network.depth:
        raise ValueError(
            f"layer {layer} is out of range: {network} has layers 0 to {network.depth}"
        )

    def compute(batch, network):
        return to_vectors(network.outputs(batch) if layer else batch)

    return df.withColumn(
        into,
        map_rows(
            df, [network.up_to(max(layer, 1))], [inputs], compute, "array<double>"
        ),
    )


def weighted_sums(
    df: DataFrame, network: Network, layer: int = 1, inputs: VectorColumn = FEATURES
) -> DataFrame:
    """Add one layer's pre-activation values (no sigmoid); ``inputs`` holds the previous layer's activations."""

    def compute(batch, network):
        return to_vectors(network.first_sums(batch))

    return df.withColumn(
        "weighted_sums",
        map_rows(df, [network.layer(layer)], [inputs], compute, "array<double>"),
    )


def trace_layers(
    df: DataFrame, network: Network, inputs: VectorColumn = FEATURES
) -> DataFrame:
    """Return one row of ``activations`` per example and ``layer``, including the input layer."""

    def compute(batch, network):
        return to_vector_lists(network.activations(batch))

    activations = map_rows(df, [network], [inputs], compute, "array<array<double>>")
    return df.select("*", posexplode(activations).alias("layer", "activations"))


def autoencode(
    df: DataFrame,
    network: Network,
    code_layer: int = 1,
    inputs: VectorColumn = FEATURES,
) -> DataFrame:
    """Add an autoencoder's ``code`` and ``reconstruction_error``. The UDF does not return the wide reconstruction."""

    def compute(batch, network):
        layers = network.activations(batch)
        return to_struct(
            code=to_vectors(layers[code_layer]),
            reconstruction_error=row_errors(layers[-1], batch),
        )

    encoded = map_rows(
        df,
        [network],
        [inputs],
        compute,
        "code array<double>, reconstruction_error double",
    )
    return df.withColumn("_encoded", encoded).select(*df.columns, "_encoded.*")


def predict_ensemble(
    df: DataFrame, members: Sequence[Network], inputs: VectorColumn = FEATURES
) -> DataFrame:
    """Add the ensemble's mean ``prediction``, its ``predicted_class`` and that class's vote count (``agreeing``)."""
    if len({(member.topology[0], member.topology[-1]) for member in members}) != 1:
        raise ValueError(
            "an ensemble needs one or more members with the same input and output widths"
        )

    def compute(batch, *networks):
        outputs = np.stack([network.outputs(batch) for network in networks])
        # Sort before summing so that floating-point rounding does not depend on member order.
        mean = np.sort(outputs, axis=0).mean(axis=0)
        predicted_classes = mean.argmax(axis=1).astype(np.int32)
        vote_counts = (outputs.argmax(axis=2) == predicted_classes).sum(
            axis=0, dtype=np.int32
        )
        return to_struct(
            prediction=to_vectors(mean),
            predicted_class=predicted_classes,
            agreeing=vote_counts,
        )

    vote = map_rows(
        df,
        members,
        [inputs],
        compute,
        "prediction array<double>, predicted_class int, agreeing int",
    )
    return df.withColumn("_vote", vote).select(*df.columns, "_vote.*")


def predict_with_row_model(
    df: DataFrame, inputs: VectorColumn = FEATURES, into: str = "prediction"
) -> DataFrame:
    """Score each row with the flat model in its ``topology`` and ``weights`` columns; rows without weights get null.

    This scales to any number of small models because they are joined to the rows rather than broadcast.
    """
    ship_package(df.sparkSession)

    def predict_batch(
        topologies: pa.Array, weights: pa.Array, vectors: pa.Array
    ) -> pa.Array:
        topology_keys = pc.binary_join(topologies.cast(pa.list_(pa.string())), ",")
        topology_keys = pc.if_else(
            (lengths(weights) > 0) & (lengths(vectors) > 0), topology_keys, None
        )
        result_indices = np.zeros(len(topology_keys), np.int64)
        results = [pa.nulls(1, pa.list_(pa.float64()))]
        for topology_key in topology_keys.drop_null().unique():
            row_indices = pc.indices_nonzero(
                pc.equal(topology_keys, topology_key)
            ).to_numpy()
            topology = topologies[row_indices[0]].as_py()
            batched_network = Network(
                topology,
                to_matrix(weights.take(row_indices), count_parameters(topology)),
            )
            result_indices[row_indices] = sum(map(len, results)) + np.arange(
                len(row_indices)
            )
            batch = inputs.matrix(vectors.take(row_indices), topology[0])
            results.append(to_vectors(batched_network.outputs(batch[:, None])[:, 0]))
        return pa.concat_arrays(results).take(result_indices)

    # Spark's Arrow writer takes quadratic time on consecutive null lists, but not on empty ones.
    model_cols = (coalesce(name, array()) for name in ("topology", "weights"))
    return df.withColumn(
        into, arrow_udf(predict_batch, "array<double>")(*model_cols, inputs.of(df))
    )
