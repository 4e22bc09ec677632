"""Jobs for stored predictions: evaluate saved text output and backfill a prediction table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from layerloom.batches import PIXELS
from layerloom.functions.vectors import top_class
from layerloom.network import Network
from layerloom.operators.examples import (
    filter_complete_images,
    filter_complete_predictions,
)
from layerloom.operators.joins import latest_per_key, filter_by_keys
from layerloom.operators.metrics import error_summary
from layerloom.operators.scoring import (
    classify,
    with_predicted_class,
    with_squared_error,
)
from layerloom.sources.folders import VersionStore, checkpoint_dataframe
from layerloom.sources.pair_lines import parse_pairs
from layerloom.sources.text import LineSource, load_lines

_PREDICTION_SCHEMA = (
    "image_id bigint, scored_by string, prediction array<double>, predicted_class int"
)


def evaluate_outputs(spark: SparkSession, runs: LineSource) -> DataFrame:
    """Recompute each run's error rate and accuracy from its text output, given as folders or a table of lines."""
    pairs = parse_pairs(load_lines(spark, runs, "run_name")).withColumn(
        "label", top_class("target")
    )
    summary = error_summary(
        with_squared_error(with_predicted_class(pairs)), ["run_name"]
    )
    return summary.select(
        "run_name",
        "n",
        col("skipped").alias("bad_lines"),
        "total_error",
        "error_rate",
        "accuracy",
    )


class PredictionTable:
    """Append-only table with one prediction per image. Appends are atomic and never rewrite existing rows."""

    def __init__(self, spark: SparkSession, path: str):
        self._loads = VersionStore(spark, path)

    def read(self) -> DataFrame:
        return self._loads.read_all(_PREDICTION_SCHEMA)

    def adopt_log(self, log_df: DataFrame) -> None:
        """Append the latest complete prediction for each logged image not yet in the table."""
        latest_df = latest_per_key(
            filter_complete_predictions(log_df), ["image_id"], ["scored_at", "log_id"]
        )
        self._add(
            self._lacking(
                with_predicted_class(latest_df).withColumnRenamed(
                    "run_name", "scored_by"
                )
            )
        )

    def backfill(self, images: DataFrame, network: Network, scored_by: str) -> None:
        """Score and append complete images not yet in the table. Missing images are identified by ID only."""
        missing_ids = checkpoint_dataframe(self._lacking(images.select("image_id")))
        unscored_df = filter_by_keys(
            filter_complete_images(images, network.topology[0]), missing_ids
        )
        self._add(
            classify(unscored_df, network, PIXELS).withColumn(
                "scored_by", lit(scored_by)
            )
        )

    def _lacking(self, df: DataFrame) -> DataFrame:
        return df.join(self.read(), "image_id", "left_anti")

    def _add(self, df: DataFrame) -> None:
        with self._loads.writing() as path:
            df.select(
                "image_id", "scored_by", "prediction", "predicted_class"
            ).write.parquet(path)
