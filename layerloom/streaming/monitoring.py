"""Monitoring tables maintained by streaming queries. Late rows are always attributed by event time.

Every micro-batch writes a new table snapshot. ``keep_snapshots`` lets the job expire its own superseded
snapshots, as described in ``KeyedTable``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    count,
    count_if,
    isnotnull,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from layerloom.functions.time import utc_date
from layerloom.network import Network
from layerloom.operators.examples import (
    filter_complete_predictions,
    join_prediction_labels,
)
from layerloom.operators.joins import prefilter_if_broadcastable
from layerloom.operators.metrics import error_summary
from layerloom.operators.scoring import with_predicted_class, with_squared_error
from layerloom.sources.digit_lines import DIGITS, LineFormat
from layerloom.sources.keyed_table import KeyedTable
from layerloom.streaming.deliveries import deduplicate_stream
from layerloom.streaming.scoring import classify_scans, score_lines, scored_lines
from layerloom.streaming.sinks import add_to_totals, foreach_batch, table_path

LOW_CONFIDENCE_THRESHOLD = 0.5


def score_and_count_classes(
    lines: DataFrame,
    network: Network,
    folder: str,
    interval: str | None = None,
    line_format: LineFormat = DIGITS,
    keep_snapshots: int | None = None,
) -> list[StreamingQuery]:
    """Score incoming lines into ``folder`` and maintain their class counts in its ``class_counts_folder``.

    With an ``interval`` the two queries run concurrently. Without one, counting starts after scoring finishes.
    """
    scoring_query = score_lines(lines, network, folder, interval, line_format)
    if interval is None:
        scoring_query.awaitTermination()
    scored = scored_lines(lines.sparkSession, folder, as_stream=True)
    return [
        scoring_query,
        track_class_counts(
            scored, class_counts_folder(folder), interval, keep_snapshots
        ),
    ]


def class_counts_folder(folder: str) -> str:
    return f"{folder}/tally"


def track_class_counts(
    scored: DataFrame,
    folder: str,
    interval: str | None = None,
    keep_snapshots: int | None = None,
) -> StreamingQuery:
    """Maintain the running count and total error per label and predicted class. The label may be null."""
    table = _class_counts_table(scored.sparkSession, folder, keep_snapshots)

    def update_totals(batch: DataFrame, batch_no: int) -> None:
        sums = batch.groupBy(*table.keys).agg(
            count("*").alias("n"), F.sum("squared_error").alias("total_error")
        )
        add_to_totals(table, sums, batch_no)

    return foreach_batch(
        scored.select(*table.keys, "squared_error"), update_totals, folder, interval
    )


def read_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _class_counts_table(spark, folder).read().drop("batch_no")


def count_classes_hourly(
    scans: DataFrame,
    network: Network,
    folder: str,
    interval: str | None = None,
    max_delay: str | None = None,
    keep_snapshots: int | None = None,
) -> StreamingQuery:
    """Maintain the scan count, mean top score and low-confidence count per UTC hour and predicted class.

    Labels are not required.
    """
    timestamped = scans.filter(isnotnull("scanned_at"))
    scored = classify_scans(timestamped, network).select(
        "scan_id",
        "scanned_at",
        "predicted_class",
        array_max("prediction").alias("top_score"),
    )
    hourly_stats = (
        deduplicate_stream(scored, ["scan_id"], "scanned_at", max_delay)
        .groupBy(window("scanned_at", "1 hour"), "predicted_class")
        .agg(
            count("*").alias("n"),
            avg("top_score").alias("mean_top_score"),
            count_if(col("top_score") < LOW_CONFIDENCE_THRESHOLD).alias("unsure"),
        )
        .withColumn("hour_start", col("window.start"))
    )
    table = _hourly_counts_table(scans.sparkSession, folder, keep_snapshots)
    return foreach_batch(
        hourly_stats,
        lambda updates, _: table.upsert(updates),
        folder,
        interval,
        mode="update",
    )


def hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _hourly_counts_table(spark, folder).read()


def track_daily_errors(
    prediction_log: DataFrame,
    images: DataFrame,
    folder: str,
    interval: str | None = None,
    max_delay: str | None = None,
    keep_snapshots: int | None = None,
) -> StreamingQuery:
    """Maintain error totals per run and UTC day from a stream of logged predictions and a static label table."""
    table = _daily_totals_table(prediction_log.sparkSession, folder, keep_snapshots)

    def update_totals(batch: DataFrame, batch_no: int) -> None:
        try:
            add_to_totals(
                table, aggregate_daily_errors(batch.persist(), images), batch_no
            )
        finally:
            batch.unpersist()

    deduplicated = deduplicate_stream(
        filter_complete_predictions(prediction_log), ["log_id"], "scored_at", max_delay
    )
    return foreach_batch(deduplicated, update_totals, folder, interval)


def aggregate_daily_errors(entries: DataFrame, images: DataFrame) -> DataFrame:
    """Aggregate logged predictions into ``n``, ``total_error`` and ``correct`` per run and UTC day.

    ``entries`` is read three times. For a small batch, only the labels of the images it references are
    shuffled. Adaptive query execution handles join skew caused by a hot ``image_id``.
    """
    labelled = join_prediction_labels(
        entries,
        prefilter_if_broadcastable(images, entries.select("image_id").distinct()),
    )
    evaluated = with_squared_error(with_predicted_class(labelled)).withColumn(
        "score_day", utc_date("scored_at")
    )
    return error_summary(evaluated, ["run_name", "score_day"]).drop(
        "skipped", "error_rate", "accuracy"
    )


def daily_errors(spark: SparkSession, folder: str) -> DataFrame:
    totals = _daily_totals_table(spark, folder).read()
    return totals.selectExpr(
        "run_name",
        "score_day",
        "n",
        "total_error / n AS error_rate",
        "correct / n AS accuracy",
    )


def upsert_latest_predictions(
    prediction_log: DataFrame,
    folder: str,
    interval: str | None = None,
    keep_snapshots: int | None = None,
) -> StreamingQuery:
    """Upsert the latest complete prediction for each image.

    No streaming state is needed, because the upsert discards older and duplicate rows.
    """
    table = _latest_predictions_table(
        prediction_log.sparkSession, folder, keep_snapshots
    )
    entries = with_predicted_class(filter_complete_predictions(prediction_log))
    return foreach_batch(
        entries, lambda batch, _: table.upsert(batch), folder, interval
    )


def latest_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return _latest_predictions_table(spark, folder).read()


def _class_counts_table(
    spark: SparkSession, folder: str, keep: int | None = None
) -> KeyedTable:
    schema = (
        "label int, predicted_class int, n bigint, total_error double, batch_no bigint"
    )
    keys = ["label", "predicted_class"]
    return KeyedTable(
        spark, table_path(folder), schema, keys, ["batch_no"], keep_snapshots=keep
    )


def _hourly_counts_table(
    spark: SparkSession, folder: str, keep: int | None = None
) -> KeyedTable:
    schema = "hour_start timestamp, predicted_class int, n bigint, mean_top_score double, unsure bigint"
    return KeyedTable(
        spark,
        table_path(folder),
        schema,
        ["hour_start", "predicted_class"],
        ["n"],
        keep_snapshots=keep,
    )


def _daily_totals_table(
    spark: SparkSession, folder: str, keep: int | None = None
) -> KeyedTable:
    schema = "run_name string, score_day date, n bigint, total_error double, correct bigint, batch_no bigint"
    return KeyedTable(
        spark,
        table_path(folder),
        schema,
        ["run_name", "score_day"],
        ["batch_no"],
        keep_snapshots=keep,
    )


def _latest_predictions_table(
    spark: SparkSession, folder: str, keep: int | None = None
) -> KeyedTable:
    schema = (
        "image_id bigint, log_id bigint, run_name string, scored_at timestamp, prediction array<double>, "
        "predicted_class int"
    )
    return KeyedTable(
        spark,
        table_path(folder),
        schema,
        ["image_id"],
        ["scored_at", "log_id"],
        keep_snapshots=keep,
    )
