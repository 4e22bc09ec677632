"""Incremental training from a stream, and scoring with the latest model version.

The trainer and scorer are separate queries that share only a model history, so each can stop,
lag or restart independently.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from layerloom.batches import FEATURES, VEC, VectorColumn
from layerloom.network import Network
from layerloom.operators.examples import is_usable_scan
from layerloom.operators.joins import latest_per_key
from layerloom.sources.folders import VersionStore
from layerloom.sources.models import ModelHistory
from layerloom.streaming.deliveries import deduplicate_stream
from layerloom.streaming.scoring import LABEL_SALTS, classify_scans, join_labels
from layerloom.streaming.sinks import materialize_batch, foreach_batch, table_path
from layerloom.training.dataset import TrainingSet
from layerloom.training.optimizers import DEFAULT_TOLERANCE, lbfgs

ITERATIONS_PER_BATCH = 5

_LIVE_PREDICTION_SCHEMA = (
    "scan_id bigint, model_version int, prediction array<double>, predicted_class int"
)


def model_history(spark: SparkSession, job_dir: str) -> ModelHistory:
    """Return the model history published by the trainer in ``job_dir``. Versions are numbered by micro-batch."""
    return ModelHistory(spark, table_path(job_dir))


def train_incrementally(
    examples: DataFrame,
    initial_network: Network,
    job_dir: str,
    interval: str | None = None,
    max_iterations: int = ITERATIONS_PER_BATCH,
    tolerance: float = DEFAULT_TOLERANCE,
    inputs: VectorColumn = FEATURES,
    choose: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Train on each micro-batch alone, warm-starting from the latest model version, and publish the result.

    ``choose`` selects the training rows from a batch. A batch with no training rows publishes nothing, and
    a batch replayed after a restart is not applied twice.
    """
    history = model_history(examples.sparkSession, job_dir)

    def train_batch(batch_df: DataFrame, batch_no: int) -> None:
        latest_version, network = history.latest(initial_network)
        if latest_version >= batch_no:
            return materialize_batch(batch_df)
        with TrainingSet(
            choose(batch_df) if choose else batch_df, inputs
        ) as training_set:
            if training_set.rows():
                history.publish(
                    batch_no,
                    training_set.fit(lbfgs(network, max_iterations, tolerance)),
                )

    return foreach_batch(
        examples if choose else examples.select(inputs.name, "target"),
        train_batch,
        job_dir,
        interval,
    )


def train_on_labelled_scans(
    scans: DataFrame,
    labels: DataFrame,
    initial_network: Network,
    job_dir: str,
    interval: str | None = None,
    max_delay: str | None = None,
    num_salts: int = LABEL_SALTS,
) -> StreamingQuery:
    """Train incrementally on scans as their labels arrive. Join state holds vectors as stored, mostly sparse.

    A label matches its scan regardless of the time between them, unless ``max_delay`` is set, which also bounds
    that gap in both directions. Within a batch, each scan's latest label is used, with ties going to the larger label.
    """
    valid_scans = scans.filter(is_usable_scan(initial_network.topology[0])).select(
        "scan_id", "scanned_at", "vec"
    )
    joined = join_labels(
        valid_scans, labels, initial_network.topology[-1], max_delay, num_salts
    )
    if max_delay is not None:
        scanned_at = col("scanned_at")
        delay = expr(f"INTERVAL {max_delay}")
        joined = joined.filter(
            col("labelled_at").between(scanned_at - delay, scanned_at + delay)
        )
    get_latest_labels = partial(
        latest_per_key, keys=["scan_id"], order=["labelled_at", "label"]
    )
    return train_incrementally(
        joined.drop("scanned_at"),
        initial_network,
        job_dir,
        interval,
        inputs=VEC,
        choose=get_latest_labels,
    )


def score_with_latest_model(
    scans: DataFrame,
    history: ModelHistory,
    initial_network: Network,
    job_dir: str,
    interval: str | None = None,
    max_delay: str | None = None,
) -> StreamingQuery:
    """Score each valid scan once with the latest model at the start of its batch, and record the model version."""
    prediction_store = VersionStore(scans.sparkSession, table_path(job_dir))

    def score_batch(batch_df: DataFrame, batch_no: int) -> None:
        if prediction_store.latest_number() >= batch_no:
            return materialize_batch(batch_df)
        version, network = history.latest(initial_network)
        with prediction_store.writing(batch_no) as path:
            classify_scans(batch_df, network).withColumn(
                "model_version", lit(version)
            ).write.parquet(path)

    deduplicated = deduplicate_stream(
        scans.select("scan_id", "scanned_at", "vec"),
        ["scan_id"],
        "scanned_at",
        max_delay,
    )
    return foreach_batch(deduplicated, score_batch, job_dir, interval)


def read_live_predictions(spark: SparkSession, job_dir: str) -> DataFrame:
    return VersionStore(spark, table_path(job_dir)).read_all(_LIVE_PREDICTION_SCHEMA)
