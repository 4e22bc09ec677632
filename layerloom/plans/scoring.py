"""Batch inference queries that score entire tables with saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from layerloom.batches import PIXELS
from layerloom.functions.vectors import sigmoid
from layerloom.jobs.predictions import PredictionTable
from layerloom.jobs.site_models import score_as_of
from layerloom.operators import scoring
from layerloom.plans.inputs import (
    TASK_WIDTHS,
    pictures,
    load_saved_network,
    task_inputs,
)
from layerloom.sources.folders import output_folder
from layerloom.sources.tables import read_table, write_and_read


def predict_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main digit model's outputs and predicted class for every complete image."""
    scored = scoring.classify(
        pictures(spark, data_dir),
        load_saved_network(spark, data_dir, "digits_main"),
        PIXELS,
    )
    return scored.select("image_id", "label", "prediction", "predicted_class")


def hidden_layer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a feature table of each image's 16 activations in the deep digit model's second layer."""
    network = load_saved_network(spark, data_dir, "digits_deep")
    features = scoring.layer_output(
        pictures(spark, data_dir), network, 2, PIXELS, "hidden_features"
    )
    return write_and_read(
        features.select("image_id", "hidden_features"),
        output_folder(spark, "hidden-features"),
    )


def all_layer_activations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tagging example's activations at every layer, including the input and output layers."""
    activations = scoring.trace_layers(
        task_inputs(spark, data_dir, "tags"),
        load_saved_network(spark, data_dir, "tags_start"),
    )
    return activations.select("example_id", "layer", "activations")


def affine_and_sigmoid_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each image's weighted sums and sigmoid activations in the small digit model's first layer."""
    pre_activations = scoring.weighted_sums(
        pictures(spark, data_dir),
        load_saved_network(spark, data_dir, "digits_small"),
        1,
        PIXELS,
    )
    return pre_activations.select(
        "image_id", "weighted_sums", sigmoid("weighted_sums").alias("activations")
    )


def ensemble_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each image's mean output over four digit models, its predicted class and how many models agree."""
    model_names = ["digits_main", "digits_small", "digits_deep", "digits_direct"]
    networks = [load_saved_network(spark, data_dir, name) for name in model_names]
    scored = scoring.predict_ensemble(pictures(spark, data_dir), networks, PIXELS)
    return scored.select("image_id", "prediction", "predicted_class", "agreeing")


def score_with_site_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each gauge example with its site's model version as of ``recorded_at``."""
    examples = task_inputs(spark, data_dir, "gauge").select(
        "example_id", "site_id", "recorded_at", "features"
    )
    versions = read_table(spark, data_dir, "site_models")
    weights = read_table(spark, data_dir, "site_weights")
    scored = score_as_of(
        examples, versions, weights, input_width=TASK_WIDTHS["gauge"][0]
    )
    return scored.select("example_id", "model_id", "prediction")


def backfill_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest logged prediction per image, backfilling missing ones with the main digit model."""
    table = PredictionTable(spark, output_folder(spark, "predictions"))
    table.adopt_log(read_table(spark, data_dir, "prediction_log"))
    network = load_saved_network(spark, data_dir, "digits_main")
    table.backfill(read_table(spark, data_dir, "digit_images"), network, "digits_main")
    return table.read()
