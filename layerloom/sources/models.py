"""Saving and loading models, either flat (one row per model) or as topologies plus a weight table."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, when

from layerloom.network import Network
from layerloom.operators import weights as W
from layerloom.session import MAX_SHARED_PARAMETERS
from layerloom.sources.folders import VersionStore, require_paths_absent
from layerloom.sources.tables import SCHEMAS, report_table
from layerloom.training.optimizers import FitResult

FLAT_MODEL_SCHEMA = SCHEMAS["flat_models"]
_MODEL_VERSION_SCHEMA = f"version int, {FLAT_MODEL_SCHEMA}, train_rows bigint, start_loss double, iterations int, train_loss double"


def model_table(
    spark: SparkSession, network: Network, name: str = "model"
) -> DataFrame:
    """Convert a network to a single-row flat model table."""
    row = {"model_name": name, "topology": network.topology, "weights": network.weights}
    return report_table(spark, [row], FLAT_MODEL_SCHEMA)


def save_network(
    spark: SparkSession, network: Network, path: str, name: str = "model"
) -> None:
    """Write a network's weights and topology to a new directory."""
    model_table(spark, network, name).write.parquet(path)


def load_network(spark: SparkSession, path: str, name: str | None = None) -> Network:
    """Load the model called ``name`` from a flat model table, or the only model if ``name`` is omitted.

    Fails unless the model has one finite weight per parameter and is small enough to broadcast.
    """
    models = spark.read.schema(FLAT_MODEL_SCHEMA).parquet(path)
    if name is not None:
        models = models.filter(col("model_name") == name)
    weights_within_limit = when(
        array_size("weights") <= MAX_SHARED_PARAMETERS, col("weights")
    )
    matches = (
        models.select("topology", weights_within_limit.alias("weights"))
        .limit(2)
        .toArrow()
    )
    if matches.num_rows != 1:
        description = "model" if name is None else f"model called {name!r}"
        raise LookupError(
            f"{path} holds {'more than one' if matches.num_rows else 'no'} {description}"
        )
    if not matches["weights"][0].is_valid:
        raise ValueError(
            f"the model in {path} has no weights or more than {MAX_SHARED_PARAMETERS}"
        )
    network = Network(
        matches["topology"][0].as_py(),
        matches["weights"][0].values.to_numpy(zero_copy_only=False),
    )
    if not np.isfinite(network.weights).all():
        raise ValueError(f"{network} in {path} has weights that are not finite")
    return network


def save_weight_tables(models: DataFrame, keys: Sequence[str], path: str) -> None:
    """Write valid flat models to a new directory as ``weights`` and ``topologies``. Invalid models are rejected.

    Extra columns are stored in ``topologies``. That table is written last, so a partial save
    cannot be loaded.
    """
    require_paths_absent(models.sparkSession, path)
    W.explode_weights(models, keys).write.parquet(f"{path}/weights")
    W.sound_models(models).drop("weights").write.parquet(f"{path}/topologies")


def load_weight_tables(
    spark: SparkSession, keys: Sequence[str], path: str
) -> DataFrame:
    """Load the tables written by ``save_weight_tables`` as flat models."""
    return W.collect_weights(
        spark.read.parquet(f"{path}/topologies"),
        spark.read.parquet(f"{path}/weights"),
        keys,
    )


class ModelHistory:
    """The version history of one model. Each version is a flat model with its training metrics."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._versions = VersionStore(spark, path)

    def latest(self, initial_network: Network) -> tuple[int, Network]:
        """Return the latest committed version number and network, or ``(0, initial_network)`` if there is none."""
        version = self._versions.latest()
        return (
            (version.number, load_network(self._spark, version.path))
            if version
            else (0, initial_network)
        )

    def publish(self, version_number: int, fit: FitResult) -> None:
        row = {
            "version": version_number,
            "model_name": f"version {version_number}",
            **fit.report(),
        }
        with self._versions.writing(version_number) as path:
            report_table(self._spark, [row], _MODEL_VERSION_SCHEMA).write.parquet(path)

    def read(self) -> DataFrame:
        """Return one row per committed version."""
        return self._versions.read_all(_MODEL_VERSION_SCHEMA)
