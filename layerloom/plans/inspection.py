"""Interpretability and diagnostic queries for the digit models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from layerloom.batches import MAX_GREY, PIXELS
from layerloom.functions.vectors import all_within
from layerloom.operators import inspection
from layerloom.operators.comparison import compute_model_errors
from layerloom.operators.weights import prune_weights
from layerloom.plans.inputs import labelled_images, pictures, load_saved_network
from layerloom.sources.folders import checkpoint_dataframe
from layerloom.sources.models import model_table


def hidden_unit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the deep model's hidden activations over all images to find dead and saturated nodes."""
    return inspection.node_statistics(
        pictures(spark, data_dir),
        load_saved_network(spark, data_dir, "digits_deep"),
        PIXELS,
    )


def hidden_unit_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the main model's hidden activations to find redundant nodes."""
    network = load_saved_network(spark, data_dir, "digits_main")
    return inspection.node_correlations(
        pictures(spark, data_dir), network, inputs=PIXELS
    )


def hidden_unit_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how ablating each hidden node affects the main model's error and predicted classes."""
    network = load_saved_network(spark, data_dir, "digits_main")
    return inspection.node_ablation(
        labelled_images(spark, data_dir), network, inputs=PIXELS
    )


def top_activating_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten images with the highest activation for each hidden node of the main model."""
    network = load_saved_network(spark, data_dir, "digits_main")
    return inspection.top_activations(
        pictures(spark, data_dir), network, "image_id", 10, inputs=PIXELS
    )


def pixel_saliency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-pixel saliency of the main model's output for each digit."""
    network = load_saved_network(spark, data_dir, "digits_main")
    saliency = inspection.input_saliency(
        labelled_images(spark, data_dir), network, PIXELS
    )
    return saliency.withColumnRenamed("input_no", "pixel_no")


def adversarial_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the main model's error per digit under adversarial perturbations of up to 32 grey levels per pixel."""
    examples = labelled_images(spark, data_dir).filter(
        all_within("pixels", 0, MAX_GREY)
    )
    network = load_saved_network(spark, data_dir, "digits_main")
    return inspection.adversarial_errors(examples, network, [0, 4, 8, 16, 32], PIXELS)


def pruned_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the main model's error after magnitude pruning of 0 to 90 percent of each layer's weights."""
    model = model_table(spark, load_saved_network(spark, data_dir, "digits_main"))
    pruned_models = checkpoint_dataframe(
        prune_weights(model, ["model_name"], [0, 25, 50, 75, 90])
    )
    errors = compute_model_errors(
        labelled_images(spark, data_dir),
        pruned_models,
        ["pruned_percent"],
        inputs=PIXELS,
    )
    return pruned_models.join(errors, "pruned_percent", "left").selectExpr(
        "pruned_percent",
        "pruned_weights",
        "total_error / n AS error_rate",
        "correct / n AS accuracy",
    )
