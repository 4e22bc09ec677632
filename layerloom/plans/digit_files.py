"""Queries for ingesting, validating, scoring and training on digit text files."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from layerloom.jobs import digits
from layerloom.ml import DigitLineParser, NetworkEstimator, RowErrorEvaluator
from layerloom.plans.inputs import SEED, held_out_rows, models_path, train_rows
from layerloom.sources.folders import output_folder, work_folder
from layerloom.sources.tables import read_table, report_table
from layerloom.sources.text import export_folders


def digit_train_and_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the digit job on the train and test text folders and report row counts, training time and test error."""
    folders = _export_text_folders(spark, data_dir)
    return digits.train_and_test(
        spark, folders["train"], folders["test"], seed=SEED
    ).summary()


def digit_train_and_save_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the digit job, save its output and return each valid test line with its prediction and error."""
    lines_df = read_table(spark, data_dir, "digit_lines")
    output_dir = output_folder(spark, "digit-output")
    run = digits.train_and_test(
        spark, train_rows(lines_df), held_out_rows(lines_df), output_dir, seed=SEED
    )
    return run.predictions.select(
        "line_id", "label", "target", "prediction", "squared_error"
    )


def digit_continue_from_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume training the deep digit model, save the new version and report loss and test error before and after."""
    folders = _export_text_folders(spark, data_dir)
    path = output_folder(spark, "digits_deep_continued")
    model_options = {
        "start_model": models_path(data_dir),
        "start_model_name": "digits_deep",
        "model_path": path,
    }
    return digits.train_and_test(
        spark, folders["train"], folders["test"], **model_options
    ).progress()


def digit_train_with_ml_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the digit job as a Spark ML pipeline, and report training loss and test error."""
    lines_df = read_table(spark, data_dir, "digit_lines")
    path = output_folder(spark, "digit-stages")
    stages = [
        DigitLineParser(handleInvalid="skip"),
        NetworkEstimator(hiddenLayers=digits.DIGIT_HIDDEN_WIDTHS, seed=SEED),
    ]
    model = Pipeline(stages=stages).fit(train_rows(lines_df))
    model.save(path)
    error_rate = RowErrorEvaluator().evaluate(
        PipelineModel.load(path).transform(held_out_rows(lines_df))
    )
    row = {
        **model.stages[-1].summary.report(),
        "error_rate": None if math.isnan(error_rate) else error_rate,
    }
    return report_table(
        spark,
        [row],
        "train_rows bigint, iterations int, train_loss double, error_rate double",
    )


def ingest_digit_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid lines to a table of scaled features and one-hot targets, and quarantine invalid lines."""
    return digits.ingest(
        spark,
        read_table(spark, data_dir, "digit_lines"),
        output_folder(spark, "digit-examples"),
    )


def score_digit_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid line with the main digit model and also write the prediction-target pairs as text."""
    lines_df = read_table(spark, data_dir, "digit_lines")
    output_dir = output_folder(spark, "digit-output")
    scored_df = digits.score(
        spark, models_path(data_dir), lines_df, output_dir, model_name="digits_main"
    ).predictions
    return scored_df.select(
        "line_id", "folder", "target", "prediction", "predicted_class", "squared_error"
    )


def evaluate_digit_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the main digit model's error rate and accuracy on the train and test text folders."""
    return digits.evaluate(
        spark,
        models_path(data_dir),
        _export_text_folders(spark, data_dir),
        model_name="digits_main",
    )


def validate_digit_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each file by validation status: valid, empty, or invalid width, pixel or label."""
    return digits.validate(spark, read_table(spark, data_dir, "digit_lines"))


def _export_text_folders(spark: SparkSession, data_dir: str) -> dict[str, str]:
    return export_folders(
        read_table(spark, data_dir, "digit_lines"),
        ["train", "test"],
        work_folder(spark, "digits"),
    )
