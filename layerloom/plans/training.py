"""Queries that train a single network with full-batch L-BFGS. Models are fitted on the train split only."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from layerloom.batches import FEATURES, MAX_GREY, PIXELS, VEC, VectorColumn
from layerloom.functions.vectors import all_within, indices_at_least
from layerloom.jobs.probabilities import class_probabilities, fit_classifier
from layerloom.operators.examples import DIGIT_CLASSES
from layerloom.operators.scoring import (
    autoencode,
    layer_output,
    predict,
    with_squared_error,
)
from layerloom.plans.inputs import (
    SEED,
    held_out_rows,
    save_output_network,
    labelled_images,
    labelled_scans,
    pictures,
    load_saved_network,
    task_examples,
    train_rows,
)
from layerloom.sources.folders import checkpoint_dataframe, output_folder
from layerloom.sources.tables import report_table
from layerloom.training.fitting import evaluate_networks, train
from layerloom.training.optimizers import FitResult
from layerloom.training.resumable import train_in_stages

_TESTED_FIT = (
    "topology array<int>, train_rows bigint, test_rows bigint, start_loss double, iterations int, "
    "weights array<double>, train_loss double, test_error double"
)
_BRIEFLY = ["train_rows", "test_rows", "weights", "train_loss", "test_error"]


def train_from_random_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a regression network with 16 hidden nodes from scratch on the response task and save it."""
    examples = task_examples(spark, data_dir, "response")
    fit = train(train_rows(examples), [16], seed=SEED)
    save_output_network(spark, fit.network, "response")
    return _evaluate_fit(fit, examples).drop("start_loss")


def train_from_given_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a digit network with 32 hidden nodes from supplied weights, so all runs share one initialization."""
    examples = labelled_images(spark, data_dir)
    initial_network = load_saved_network(spark, data_dir, "digits_start")
    fit = train(
        train_rows(examples), [32], start=initial_network.weights, inputs=PIXELS
    )
    save_output_network(spark, fit.network, "digits_from_start")
    return _evaluate_fit(fit, examples, PIXELS)


def continue_training_on_new_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the main digit model on unseen images for 20 iterations, save a new version and compare the two."""
    examples = labelled_images(spark, data_dir)
    base_network = load_saved_network(spark, data_dir, "digits_main")
    fit = train(
        train_rows(examples), start=base_network, max_iterations=20, inputs=PIXELS
    )
    save_output_network(spark, fit.network, "digits_main_continued")
    error_before, error_after = evaluate_networks(
        held_out_rows(examples), [base_network, fit.network], PIXELS
    ).means
    return report_table(
        spark,
        [{**fit.report(), "start_test_error": error_before, "test_error": error_after}],
        "topology array<int>, train_rows bigint, start_loss double, start_test_error double, iterations int, "
        "weights array<double>, train_loss double, test_error double",
    )


def train_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the response task in three checkpointed stages of 15 iterations, restarting after the second."""
    examples = train_rows(task_examples(spark, data_dir, "response"))
    network = load_saved_network(spark, data_dir, "response_start")
    path = output_folder(spark, "response-stages")
    train_in_stages(examples, network, path, stages=2, max_iterations=15)
    stages = train_in_stages(examples, network, path, stages=3, max_iterations=15)
    return stages.selectExpr(
        "version AS round_no",
        "train_rows",
        "start_loss",
        "iterations",
        "weights",
        "train_loss",
    )


def train_deep_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a digit classifier with hidden layers of 32 and 16 nodes for at most 100 iterations."""
    examples = labelled_images(spark, data_dir)
    fit = train(
        train_rows(examples), [32, 16], seed=SEED, max_iterations=100, inputs=PIXELS
    )
    save_output_network(spark, fit.network, "digits_deep")
    return _evaluate_fit(fit, examples, PIXELS).select(_BRIEFLY)


def train_without_hidden_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the baseline digit classifier, which connects the pixels directly to the outputs."""
    examples = labelled_images(spark, data_dir)
    fit = train(train_rows(examples), [], seed=SEED, inputs=PIXELS)
    save_output_network(spark, fit.network, "digits_direct")
    return _evaluate_fit(fit, examples, PIXELS).select(_BRIEFLY)


def train_multilabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a multilabel network and return its predicted tags for the held-out examples."""
    examples = task_examples(spark, data_dir, "tags")
    network = train(train_rows(examples), [16], seed=SEED).network
    save_output_network(spark, network, "tags")
    scored = with_squared_error(predict(held_out_rows(examples), network))
    tags = indices_at_least("prediction", 0.5).alias("predicted_tags")
    return scored.select("example_id", "prediction", tags, "squared_error")


def train_autoencoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an autoencoder and return each image's 32-dimensional latent code and reconstruction error."""
    images = pictures(spark, data_dir).filter(all_within("pixels", 0, MAX_GREY))
    network = train(
        train_rows(images), [32], seed=SEED, inputs=PIXELS, targets=PIXELS
    ).network
    save_output_network(spark, network, "digits_autoencoder")
    return autoencode(images, network, inputs=PIXELS).select(
        "image_id", "folder", "code", "reconstruction_error"
    )


def train_on_sparse_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a digit network directly on sparse and dense scan vectors joined to their labels."""
    scans = checkpoint_dataframe(
        labelled_scans(spark, data_dir).select("vec", "target")
    )
    fit = train(scans, [16], seed=SEED, inputs=VEC)
    save_output_network(spark, fit.network, "digits_from_scans")
    row = {
        **fit.report(),
        "sparse_rows": scans.filter(isnotnull("vec.indices")).count(),
    }
    return report_table(
        spark,
        [row],
        "train_rows bigint, sparse_rows bigint, weights array<double>, train_loss double",
    )


def train_head_on_hidden_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a new output layer on the main model's frozen hidden layer and save both as one model."""
    feature_extractor = load_saved_network(spark, data_dir, "digits_main").up_to(1)
    examples = layer_output(
        labelled_images(spark, data_dir), feature_extractor, 1, PIXELS, into="features"
    )
    fit = train(train_rows(examples), [], seed=SEED)
    save_output_network(
        spark, feature_extractor.followed_by(fit.network), "digits_new_head"
    )
    return _evaluate_fit(fit, examples).select(_BRIEFLY)


def class_probabilities_from_hidden_layer(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return each image's class probabilities from a logistic regression on the main model's hidden layer.

    The network and classifier are saved as one pipeline, which is then reloaded to score the images.
    """
    examples = train_rows(labelled_images(spark, data_dir))
    path = output_folder(spark, "digit-classifier")
    fit_classifier(
        examples, load_saved_network(spark, data_dir, "digits_main"), inputs=PIXELS
    ).save(path)
    scored = class_probabilities(
        pictures(spark, data_dir), PipelineModel.load(path), DIGIT_CLASSES
    )
    return scored.select(
        "image_id", "folder", "label", "probabilities", "predicted_class"
    )


def distill_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distill the main digit model into a network with 16 hidden nodes. No labels are required."""
    examples = predict(
        pictures(spark, data_dir),
        load_saved_network(spark, data_dir, "digits_main"),
        PIXELS,
        into="target",
    )
    fit = train(train_rows(examples), [16], seed=SEED, inputs=PIXELS)
    save_output_network(spark, fit.network, "digits_distilled")
    return _evaluate_fit(fit, examples, PIXELS).select(_BRIEFLY)


def _evaluate_fit(
    fit: FitResult, examples: DataFrame, inputs: VectorColumn = FEATURES
) -> DataFrame:
    row_count, (error,) = evaluate_networks(
        held_out_rows(examples), [fit.network], inputs
    )
    return report_table(
        examples.sparkSession,
        [{**fit.report(), "test_rows": row_count, "test_error": error}],
        _TESTED_FIT,
    )
