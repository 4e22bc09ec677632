"""Queries for losses, gradients and training with plain gradient descent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from layerloom.batches import PIXELS
from layerloom.operators import gradients
from layerloom.operators import weights as W
from layerloom.operators.comparison import compute_model_errors
from layerloom.plans.inputs import (
    SEED,
    save_output_network,
    labelled_images,
    load_saved_network,
    task_examples,
    train_rows,
    unpacked_examples,
)
from layerloom.sources.folders import output_folder
from layerloom.sources.models import model_table
from layerloom.sources.tables import read_table, report_table, write_and_read
from layerloom.training import descent


def backprop_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each labelled image's backpropagation deltas at every layer of the deep digit model."""
    network = load_saved_network(spark, data_dir, "digits_deep")
    deltas_df = gradients.layer_deltas(
        labelled_images(spark, data_dir), network, PIXELS
    )
    return deltas_df.select("image_id", "layer", "deltas")


def example_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-example loss and gradient for the response task."""
    network = load_saved_network(spark, data_dir, "response_start")
    return gradients.row_gradients(
        task_examples(spark, data_dir, "response"), network, "example_id"
    )


def dataset_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid model's training loss over the packed examples that match its input and output widths."""
    models_df = read_table(spark, data_dir, "flat_models")
    errors_df = compute_model_errors(
        unpacked_examples(spark, data_dir), models_df, ["model_name"]
    )
    return (
        W.sound_models(models_df)
        .join(errors_df, "model_name", "left")
        .selectExpr(
            "model_name",
            "zeroifnull(n) AS n",
            "total_error / 2 AS total_loss",
            "total_error / 2 / n AS mean_loss",
        )
    )


def batch_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the main digit model's full-batch gradient over the training images, one row per parameter."""
    network = load_saved_network(spark, data_dir, "digits_main")
    return gradients.gradient_table(_training_images(spark, data_dir), network, PIXELS)


def sampled_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the response network's gradient from a deterministic 10% sample of its training rows."""
    train_df = train_rows(task_examples(spark, data_dir, "response"))
    network = load_saved_network(spark, data_dir, "response_start")
    return gradients.sample_gradient(train_df, network, "example_id", 0.1, SEED)


def gradient_norms_by_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weight, per-row gradient and batch gradient norms for each layer of the deep digit model."""
    network = load_saved_network(spark, data_dir, "digits_deep")
    return gradients.layer_norms(_training_images(spark, data_dir), network, PIXELS)


def gradient_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply one full-batch gradient step of size 0.5 to the small digit model and save its weight table."""
    network = load_saved_network(spark, data_dir, "digits_small")
    gradient_df = gradients.mean_gradient(
        _training_images(spark, data_dir), network, PIXELS
    )
    updated_df = W.apply_gradient_step(
        W.explode_weights(model_table(spark, network), []), gradient_df, 0.5
    )
    saved_df = write_and_read(updated_df, output_folder(spark, "stepped-weights"))
    return saved_df.select(
        "pos", "layer", "src", "dst", "old_weight", col("weight").alias("new_weight")
    )


def gradient_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the small digit model for ten full-batch steps of size 0.5, save it and return loss and norm history."""
    network = load_saved_network(spark, data_dir, "digits_small")
    trained, history_df = descent.run_gradient_descent(
        _training_images(spark, data_dir), network, 10, 0.5, PIXELS
    )
    save_output_network(spark, trained, "digits_small_descended")
    return history_df


def step_size_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the small digit model's loss after one step of each size from 2^-3 to 2^6, and flag the best size."""
    network = load_saved_network(spark, data_dir, "digits_small")
    exponents = range(-3, 7)
    step_sizes = [2.0**exponent for exponent in exponents]
    losses = descent.losses_along_gradient(
        _training_images(spark, data_dir), network, step_sizes, PIXELS
    )
    best_index = min(
        range(len(losses)), key=lambda i: round(losses[i], 12), default=None
    )
    rows = (
        {
            "exponent": exponents[i],
            "step_size": step_sizes[i],
            "loss": loss,
            "chosen": i == best_index,
        }
        for i, loss in enumerate(losses)
    )
    return report_table(
        spark, rows, "exponent int, step_size double, loss double, chosen boolean"
    )


def daily_batch_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the response network with one step per daily batch, reporting each batch's loss before and after."""
    df = train_rows(task_examples(spark, data_dir, "response"))
    history_df = descent.run_daily_gradient_descent(
        df, load_saved_network(spark, data_dir, "response_start"), "recorded_at", 1.0
    )
    return history_df.withColumnRenamed("day", "record_day")


def _training_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_rows(labelled_images(spark, data_dir))
