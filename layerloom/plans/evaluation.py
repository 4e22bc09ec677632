"""Queries that evaluate saved models and logged predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    isnotnull,
    lit,
    row_number,
    try_element_at,
    when,
)

from layerloom.batches import PIXELS
from layerloom.functions.time import utc_date
from layerloom.functions.vectors import is_finite_vector, one_hot, row_loss
from layerloom.jobs.predictions import evaluate_outputs
from layerloom.operators import metrics
from layerloom.operators.comparison import compare_with_log, compute_model_errors
from layerloom.operators.examples import (
    DIGIT_CLASSES,
    DIGIT_PIXELS,
    filter_complete_predictions,
)
from layerloom.operators.scoring import classify, with_squared_error
from layerloom.plans.inputs import (
    SEED,
    judged_log,
    labelled_images,
    load_saved_network,
    scored_images,
)
from layerloom.sources.tables import read_table


def embedding_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the embedding network's total and mean row error, and the number of invalid rows skipped."""
    network = load_saved_network(spark, data_dir, "embedding_start")
    input_width, *_, num_classes = network.topology
    is_valid = is_finite_vector("embedding", input_width) & col("label").between(
        0, num_classes - 1
    )
    examples_df = read_table(spark, data_dir, "embeddings").select(
        when(is_valid, col("embedding")).alias("features"),
        when(is_valid, col("label")).alias("label"),
    )
    scored_df = with_squared_error(
        classify(
            examples_df.withColumn("target", one_hot("label", num_classes)), network
        )
    )
    summary_df = metrics.error_summary(scored_df)
    return summary_df.selectExpr(
        "n", "skipped", "total_error AS total_sse", "error_rate AS mean_row_sse"
    )


def rank_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all valid digit models in one pass and rank them by error within each folder."""
    is_digit_model = (get("topology", 0) == DIGIT_PIXELS) & (
        try_element_at("topology", lit(-1)) == DIGIT_CLASSES
    )
    models_df = read_table(spark, data_dir, "flat_models").filter(is_digit_model)
    errors_df = compute_model_errors(
        labelled_images(spark, data_dir), models_df, ["model_name"], ["folder"], PIXELS
    )
    rates_df = errors_df.selectExpr(
        "model_name",
        "folder",
        "n",
        "total_error / n AS error_rate",
        "correct / n AS accuracy",
    )
    rank_window = Window.partitionBy("folder").orderBy(
        F.round("error_rate", 9), "model_name"
    )
    return rates_df.withColumn("model_rank", row_number().over(rank_window))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the main model's confusion matrix per folder."""
    return metrics.confusion(scored_images(spark, data_dir), ["folder"])


def reject_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the main model's coverage and accuracy when predictions below each score threshold are rejected."""
    return metrics.reject_curve(scored_images(spark, data_dir))


def error_by_writer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the main model's error per writer and each writer's share of the total error."""
    writer_errors_df = metrics.error_shares(scored_images(spark, data_dir), "writer_id")
    return writer_errors_df.select(
        "writer_id", "n", "error_rate", "accuracy", "error_share"
    )


def daily_error_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the main model's error per UTC capture date and over a trailing 7-day window."""
    scored_df = scored_images(spark, data_dir).filter(isnotnull("captured_at"))
    trend_df = metrics.error_trend(
        scored_df.withColumn("capture_day", utc_date("captured_at")),
        "capture_day",
        days=7,
    )
    return trend_df.withColumnRenamed("trailing_error_rate", "week_error_rate")


def worst_examples_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 images per digit on which the main model has the highest squared error."""
    scored_df = scored_images(spark, data_dir).select(
        "label", "image_id", "predicted_class", "squared_error"
    )
    top_errors_df = metrics.top_error_rows(scored_df, ["label"], "image_id", 20)
    return top_errors_df.select(
        "label", "place", "image_id", "predicted_class", "squared_error"
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of the main model's row errors per digit."""
    quantiles_df = metrics.error_quantiles(
        scored_images(spark, data_dir), ["label"], [50, 90, 99]
    )
    return quantiles_df.select("label", "pct", "n", "error_quantile")


def compare_with_logged_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the main model with each logged run on exactly the images that the run scored."""
    log_df = filter_complete_predictions(read_table(spark, data_dir, "prediction_log"))
    return compare_with_log(scored_images(spark, data_dir), log_df)


def decode_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode logged predictions into a class, top score and margin over the runner-up, deduplicated by log ID."""
    decoded_df = metrics.decode(read_table(spark, data_dir, "prediction_log"))
    return decoded_df.select(
        "log_id", "predicted_class", "top_score", "margin"
    ).dropDuplicates(["log_id"])


def pair_predictions_with_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each logged prediction to its true target and add its squared error and training loss."""
    pairs_df = judged_log(spark, data_dir).withColumn(
        "row_loss", row_loss("prediction", "target")
    )
    return pairs_df.select(
        "log_id",
        "image_id",
        "run_name",
        "prediction",
        "target",
        "squared_error",
        "row_loss",
    )


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per logged run and digit."""
    return metrics.class_metrics(
        judged_log(spark, data_dir), ["run_name"]
    ).withColumnRenamed("class_no", "digit")


def top_k_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute top-k accuracy per logged run."""
    return metrics.top_k_hits(judged_log(spark, data_dir), ["run_name"])


def per_class_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per logged run and digit."""
    return metrics.class_auc(
        judged_log(spark, data_dir), ["run_name"]
    ).withColumnRenamed("class_no", "digit")


def bootstrap_error_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged run's error rate with a 95% confidence interval from 200 bootstrap resamples."""
    return metrics.error_interval(
        judged_log(spark, data_dir), ["run_name"], "log_id", seed=SEED
    )


def evaluate_saved_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each run's error rate and accuracy from its saved text output."""
    return evaluate_outputs(spark, read_table(spark, data_dir, "output_lines"))
