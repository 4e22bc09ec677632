"""Queries that run a streaming job over an entire table and return the job's stored output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, unix_seconds

from layerloom.batches import PIXELS
from layerloom.plans.inputs import labelled_images, load_saved_network, train_rows
from layerloom.sources.folders import output_folder, work_folder
from layerloom.sources.replay import TableReplay
from layerloom.sources.tables import read_table, report_table, stream_table
from layerloom.sources.text import export_lines, stream_lines
from layerloom.streaming import learning, monitoring, scoring
from layerloom.streaming.sinks import await_all, await_backlog, running
from layerloom.training.fitting import evaluate_networks

_DELIVERIES = 3
_POLL = "100 milliseconds"


def stream_score_digit_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the digit lines as a text file stream and return running counts and errors per label and class."""
    output_dir = output_folder(spark, "scored-lines")
    network = load_saved_network(spark, data_dir, "digits_main")
    input_dir = export_lines(
        read_table(spark, data_dir, "digit_lines"), work_folder(spark, "inbox")
    )
    await_all(
        monitoring.score_and_count_classes(
            stream_lines(spark, input_dir), network, output_dir
        )
    )
    return monitoring.read_class_counts(
        spark, monitoring.class_counts_folder(output_dir)
    )


def stream_score_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and score the scan feed, returning one prediction per valid scan."""
    output_dir = output_folder(spark, "scan-scores")
    network = load_saved_network(spark, data_dir, "digits_main")
    scoring.score_scans(
        stream_table(spark, data_dir, "scan_feed"), network, output_dir
    ).awaitTermination()
    return scoring.read_scored_scans(spark, output_dir)


def stream_hourly_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the scan count, mean top score and low-confidence count per UTC hour and predicted digit."""
    output_dir = output_folder(spark, "hourly-counts")
    network = load_saved_network(spark, data_dir, "digits_main")
    monitoring.count_classes_hourly(
        stream_table(spark, data_dir, "scan_feed"), network, output_dir
    ).awaitTermination()
    return monitoring.hourly_counts(spark, output_dir)


def stream_pair_scans_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each scan with every label assigned to it within 24 hours and compute the main model's error per pair."""
    output_dir = output_folder(spark, "labelled-scans")
    network = load_saved_network(spark, data_dir, "digits_main")
    scans = stream_table(spark, data_dir, "scan_feed")
    labels = stream_table(spark, data_dir, "scan_labels")
    scoring.score_labelled_scans(scans, labels, network, output_dir).awaitTermination()
    return scoring.read_labelled_pairs(spark, output_dir)


def stream_running_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the error rate and accuracy per run and UTC day from the prediction log."""
    output_dir = output_folder(spark, "daily-errors")
    images = read_table(spark, data_dir, "digit_images")
    monitoring.track_daily_errors(
        stream_table(spark, data_dir, "prediction_log"), images, output_dir
    ).awaitTermination()
    return monitoring.daily_errors(spark, output_dir)


def stream_upsert_latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each image's latest complete prediction from a log whose records arrive out of order."""
    output_dir = output_folder(spark, "latest-predictions")
    monitoring.upsert_latest_predictions(
        stream_table(spark, data_dir, "prediction_log"), output_dir
    ).awaitTermination()
    return monitoring.latest_predictions(spark, output_dir)


def stream_continue_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally train the small digit model on three batches of training images, restarting the query for each."""
    output_dir = output_folder(spark, "continued-training")
    initial_network = load_saved_network(spark, data_dir, "digits_small")
    examples = train_rows(labelled_images(spark, data_dir)).select(
        "image_id", "pixels", "target"
    )
    replay = TableReplay(
        examples, pmod(F.hash("image_id"), _DELIVERIES), work_folder(spark, "pictures")
    )
    for batch_index in range(_DELIVERIES):
        replay.deliver(batch_index)
        learning.train_incrementally(
            replay.stream(), initial_network, f"{output_dir}/trainer", inputs=PIXELS
        ).awaitTermination()

    history = learning.model_history(spark, f"{output_dir}/trainer")
    _, final_network = history.latest(initial_network)
    counts = (
        history.read()
        .selectExpr("zeroifnull(sum(train_rows)) AS train_rows", "count(*) AS batches")
        .first()
    )
    start_loss, final_loss = (
        None if error is None else error / 2
        for error in evaluate_networks(
            examples, [initial_network, final_network], PIXELS
        ).means
    )
    return report_table(
        spark,
        [
            {
                **counts.asDict(),
                "start_loss": start_loss,
                "weights": final_network.weights,
                "final_loss": final_loss,
            }
        ],
        "train_rows bigint, batches int, start_loss double, weights array<double>, final_loss double",
    )


def stream_score_with_live_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid scan with the latest model version available when it arrived.

    Scans and labels are replayed in three time periods. In each, the scoring query processes the new scans,
    then the training query trains on the new labels and publishes the version used in the next period.
    Version 0 is the small digit model.
    """
    output_dir = output_folder(spark, "live-model")
    initial_network = load_saved_network(spark, data_dir, "digits_small")
    feed = read_table(spark, data_dir, "scan_feed")
    probabilities = [period / _DELIVERIES for period in range(1, _DELIVERIES)]
    period_ends = feed.select(
        unix_seconds("received_at").alias("second")
    ).approxQuantile("second", probabilities, 0.001)

    def assign_period(timestamp_col: str) -> Column:
        return sum(
            ((unix_seconds(timestamp_col) > end).cast("int") for end in period_ends),
            lit(0),
        )

    scans = feed.select(
        "scan_id", "scanned_at", "vec", assign_period("received_at").alias("period")
    )
    labels = read_table(spark, data_dir, "scan_labels").withColumn(
        "period", assign_period("labelled_at")
    )
    scoring_replay = TableReplay(scans, col("period"), work_folder(spark, "scans"))
    # Replay each period's scans and labels together so the training query reads them in a single micro-batch.
    training_replay = TableReplay(
        scans.unionByName(labels, True),
        col("period"),
        work_folder(spark, "scans-and-labels"),
    )
    history = learning.model_history(spark, f"{output_dir}/trainer")
    training_stream = training_replay.stream()
    with (
        running(
            learning.score_with_latest_model(
                scoring_replay.stream(),
                history,
                initial_network,
                f"{output_dir}/scorer",
                _POLL,
            )
        ) as scoring_query,
        running(
            learning.train_on_labelled_scans(
                training_stream,
                training_stream,
                initial_network,
                f"{output_dir}/trainer",
                _POLL,
            )
        ) as training_query,
    ):
        for period in range(_DELIVERIES):
            for replay, query in (
                (scoring_replay, scoring_query),
                (training_replay, training_query),
            ):
                replay.deliver(period)
                await_backlog(query)
    return learning.read_live_predictions(spark, f"{output_dir}/scorer")
