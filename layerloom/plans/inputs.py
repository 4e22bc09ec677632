"""Dataset and model loaders shared by several queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from layerloom.batches import PIXELS
from layerloom.functions.vectors import is_finite_vector
from layerloom.network import Network
from layerloom.operators import examples as E
from layerloom.operators.scoring import (
    classify,
    with_predicted_class,
    with_squared_error,
)
from layerloom.sources.folders import output_folder
from layerloom.sources.models import load_network, save_network
from layerloom.sources.tables import read_table

# Fixed seed for random weight initialization, so that query results are reproducible.
SEED = 42

# The input and output widths of the learning tasks in vector_examples.
TASK_WIDTHS = {"gauge": (4, 1), "response": (6, 3), "tags": (12, 5), "xor": (2, 1)}


def models_path(data_dir: str) -> str:
    return f"{data_dir}/flat_models.parquet"


def load_saved_network(spark: SparkSession, data_dir: str, name: str) -> Network:
    return load_network(spark, models_path(data_dir), name)


def save_output_network(spark: SparkSession, network: Network, name: str) -> None:
    """Save a query's model and its topology to the output folder ``name``."""
    save_network(spark, network, output_folder(spark, name), name)


def train_rows(df: DataFrame) -> DataFrame:
    return df.filter(col("folder") == "train")


def held_out_rows(df: DataFrame) -> DataFrame:
    return df.filter(col("folder") == "test")


def pictures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the digit images with 784 finite pixels, including unlabelled ones."""
    return E.filter_complete_images(read_table(spark, data_dir, "digit_images"))


def labelled_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid digit images with a label from 0 to 9 and add a one-hot target."""
    return E.with_one_hot_target(pictures(spark, data_dir))


def scored_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the labelled images with the main digit model, adding the prediction, class and squared error."""
    network = load_saved_network(spark, data_dir, "digits_main")
    return with_squared_error(
        classify(labelled_images(spark, data_dir), network, PIXELS)
    )


def task_inputs(spark: SparkSession, data_dir: str, task: str) -> DataFrame:
    """Load a task's examples whose features are valid for scoring, regardless of their target."""
    return _task_rows(spark, data_dir, task).filter(
        is_finite_vector("features", TASK_WIDTHS[task][0])
    )


def task_examples(spark: SparkSession, data_dir: str, task: str) -> DataFrame:
    """Load a task's examples that are valid for training."""
    return _task_rows(spark, data_dir, task).filter(E.is_trainable(*TASK_WIDTHS[task]))


def labelled_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.join_latest_labels(
        read_table(spark, data_dir, "scan_feed"),
        read_table(spark, data_dir, "scan_labels"),
    )


def unpacked_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.unpack(
        read_table(spark, data_dir, "packed_examples").dropDuplicates(["packed_id"])
    )


def judged_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load complete, deduplicated logged predictions for labelled images, with label, target, class and error."""
    log_df = with_predicted_class(
        E.filter_complete_predictions(read_table(spark, data_dir, "prediction_log"))
    )
    images_df = read_table(spark, data_dir, "digit_images")
    return with_squared_error(
        E.join_prediction_labels(log_df.dropDuplicates(["log_id"]), images_df)
    )


def _task_rows(spark: SparkSession, data_dir: str, task: str) -> DataFrame:
    return read_table(spark, data_dir, "vector_examples").filter(col("task") == task)
