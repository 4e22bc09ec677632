"""Streaming inference on text files and scans, and stream-stream joins of scans with their labels.

Vectors are scored before any shuffle, so only ids and a few outputs reach the state store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from layerloom.batches import VEC
from layerloom.functions.vectors import one_hot
from layerloom.jobs.digits import score_each_line
from layerloom.network import Network
from layerloom.operators.examples import is_usable_scan, filter_valid_labels
from layerloom.operators.scoring import classify, with_squared_error
from layerloom.sources.digit_lines import DIGITS, LineFormat
from layerloom.sources.tables import stream_parquet
from layerloom.streaming.deliveries import deduplicate_stream
from layerloom.streaming.sinks import append_rows, table_path

LABEL_SALTS = 4

# Add 24 hours as two 12-hour intervals: Spark adds a whole day in the session time zone, where DST changes its length.
_LABEL_WINDOW_CONDITION = "labelled_at BETWEEN scanned_at AND scanned_at + INTERVAL 12 HOURS + INTERVAL 12 HOURS"

_LINE_SCHEMA = (
    "file_name string, label int, prediction array<double>, target array<double>, predicted_class int, "
    "squared_error double, features array<double>, reason string, line string, status string"
)
_SCAN_SCHEMA = (
    "scan_id bigint, scanned_at timestamp, prediction array<double>, predicted_class int, "
    "vec struct<width: int, indices: array<int>, vals: array<double>>, status string"
)
_PAIR_SCHEMA = "scan_id bigint, labelled_at timestamp, label int, predicted_class int, squared_error double"
_SCORED, _QUARANTINED = "scored", "quarantined"


def score_lines(
    lines: DataFrame,
    network: Network,
    folder: str,
    interval: str | None = None,
    line_format: LineFormat = DIGITS,
) -> StreamingQuery:
    """Append the prediction and target for each valid line, and quarantine each invalid line with a reason.

    Both outputs are partitions of one table, so a batch is read once and committed atomically.
    Unlabelled lines are stored with their ``features`` instead of a target.
    """
    scored = score_each_line(lines, network, line_format).withColumn(
        "status", _status(isnull("reason"))
    )
    return append_rows(scored, folder, interval, ["status"])


def scored_lines(
    spark: SparkSession, folder: str, as_stream: bool = False
) -> DataFrame:
    """Read the scored rows written by ``score_lines`` as a batch or streaming DataFrame."""
    df = _read_output_table(spark, folder, _LINE_SCHEMA, as_stream)
    return df.filter(col("status") == _SCORED).drop("reason", "line", "status")


def read_quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    df = _read_output_table(spark, folder, _LINE_SCHEMA)
    return df.filter(col("status") == _QUARANTINED).select(
        "file_name", "line", "reason"
    )


def classify_scans(scans: DataFrame, network: Network) -> DataFrame:
    """Classify usable scans, sparse or dense, replacing ``vec`` with ``prediction`` and ``predicted_class``."""
    return classify(
        scans.filter(is_usable_scan(network.topology[0])), network, VEC
    ).drop("vec")


def score_scans(
    scans: DataFrame,
    network: Network,
    folder: str,
    interval: str | None = None,
    max_delay: str | None = None,
) -> StreamingQuery:
    """Append one prediction per usable scan, and quarantine unusable scans with their ``vec``."""
    is_usable = col("usable")
    flagged = scans.withColumn("usable", is_usable_scan(network.topology[0]))
    scored = classify(
        flagged.withColumn("features", when(is_usable, col("vec"))), network
    ).select(
        "scan_id",
        "scanned_at",
        "prediction",
        "predicted_class",
        when(~is_usable, col("vec")).alias("vec"),
        _status(is_usable).alias("status"),
    )
    return append_rows(
        deduplicate_stream(scored, ["scan_id"], "scanned_at", max_delay),
        folder,
        interval,
        ["status"],
    )


def read_scored_scans(spark: SparkSession, folder: str) -> DataFrame:
    df = _read_output_table(spark, folder, _SCAN_SCHEMA)
    return df.filter(col("status") == _SCORED).select(
        "scan_id", "prediction", "predicted_class"
    )


def read_quarantined_scans(spark: SparkSession, folder: str) -> DataFrame:
    return (
        _read_output_table(spark, folder, _SCAN_SCHEMA)
        .filter(col("status") == _QUARANTINED)
        .select("scan_id", "vec")
    )


def join_labels(
    scans: DataFrame,
    labels: DataFrame,
    classes: int,
    max_delay: str | None,
    num_salts: int,
) -> DataFrame:
    """Join each scan to its distinct valid labels and add the one-hot ``target``.

    Either side may arrive first. The join key is salted so that a scan with many labels does not stall a
    batch: labels are hashed into ``num_salts`` buckets and the scan is replicated to each. Join state is
    bounded if ``max_delay`` is set and the result is filtered by an event-time range between the two sides.
    """
    scans = deduplicate_stream(scans, ["scan_id"], "scanned_at", max_delay)
    label_keys = ["scan_id", "labelled_at", "label"]
    labels = deduplicate_stream(
        filter_valid_labels(labels[label_keys], classes),
        label_keys,
        "labelled_at",
        max_delay,
    )
    replicated = scans.withColumn("salt", explode(sequence(lit(0), lit(num_salts - 1))))
    salted = labels.withColumn("salt", pmod(F.hash("labelled_at", "label"), num_salts))
    return (
        replicated.join(salted, ["scan_id", "salt"])
        .drop("salt")
        .withColumn("target", one_hot("label", classes))
    )


def score_labelled_scans(
    scans: DataFrame,
    labels: DataFrame,
    network: Network,
    folder: str,
    interval: str | None = None,
    max_delay: str | None = None,
    num_salts: int = LABEL_SALTS,
) -> StreamingQuery:
    """Append the predicted class and error for each scan-label pair labelled within 24 hours after the scan."""
    scored = classify_scans(
        scans.select("scan_id", "scanned_at", "vec").filter(isnotnull("scanned_at")),
        network,
    )
    pairs = join_labels(
        scored, labels, network.topology[-1], max_delay, num_salts
    ).filter(_LABEL_WINDOW_CONDITION)
    return append_rows(
        with_squared_error(pairs).drop("scanned_at", "prediction", "target"),
        folder,
        interval,
    )


def read_labelled_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return _read_output_table(spark, folder, _PAIR_SCHEMA)


def _status(is_scored: Column) -> Column:
    return when(is_scored, _SCORED).otherwise(_QUARANTINED)


def _read_output_table(
    spark: SparkSession, folder: str, schema: str, as_stream: bool = False
) -> DataFrame:
    if as_stream:
        return stream_parquet(spark, table_path(folder), schema)
    return spark.read.schema(schema).parquet(table_path(folder))
