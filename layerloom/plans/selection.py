"""Model selection queries that fit and compare multiple candidates."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod

from layerloom.plans.inputs import (
    SEED,
    held_out_rows,
    save_output_network,
    load_saved_network,
    task_examples,
    train_rows,
)
from layerloom.sources.tables import report_table
from layerloom.training import selection
from layerloom.training.selection import Trial

_RESULT = "weights array<double>, train_loss double"


def train_to_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare iterations and loss at tolerances 1e-2 and 1e-6 on the gauge task, from the same initial weights."""
    tolerances = {"loose": 1e-2, "tight": 1e-6}
    examples = train_rows(task_examples(spark, data_dir, "gauge"))
    fits = selection.sweep_tolerances(
        examples, [4], list(tolerances.values()), SEED, max_iterations=60
    )
    rows = (
        {"setting": setting, **fit.report()} for setting, fit in zip(tolerances, fits)
    )
    return report_table(
        spark,
        rows,
        f"setting string, train_rows bigint, iterations int, converged boolean, {_RESULT}",
    )


def search_topologies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four topologies on the response task and save the model with the lowest held-out error."""
    examples = task_examples(spark, data_dir, "response")
    trials = selection.sweep_topologies(
        train_rows(examples), held_out_rows(examples), [[], [4], [16], [16, 8]], SEED
    )
    rows = _save_best_model(
        spark, "candidate", dict(enumerate(trials, 1)), "response_best_shape"
    )
    schema = f"candidate int, topology array<int>, train_rows bigint, {_RESULT}, test_error double, chosen boolean"
    return report_table(spark, rows, schema)


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three-fold cross-validation of a network with 8 hidden nodes on all response examples."""
    examples = task_examples(spark, data_dir, "response")
    trials = selection.try_folds(
        examples, pmod("example_id", 3), [8], SEED, max_iterations=30
    )
    rows = ({"fold": fold, **trial.report()} for fold, trial in trials.items())
    return report_table(
        spark,
        rows,
        f"fold int, train_rows bigint, test_rows bigint, {_RESULT}, test_error double",
    )


def best_of_random_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the xor task from four random initialisations and save the model with the lowest training loss."""
    fits = selection.sweep_seeds(
        train_rows(task_examples(spark, data_dir, "xor")), [5], range(SEED, SEED + 4)
    )
    best = min(fits, key=lambda fit: fit.loss)
    save_output_network(spark, best.network, "xor_best_start")
    rows = (
        {"start_no": start_no, "chosen": fit is best, **fit.report()}
        for start_no, fit in enumerate(fits, 1)
    )
    return report_table(
        spark,
        rows,
        f"start_no int, train_rows bigint, start_loss double, {_RESULT}, chosen boolean",
    )


def train_with_validation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the tagging task, validate every five iterations and save the snapshot with the lowest held-out error."""
    examples = task_examples(spark, data_dir, "tags")
    initial_network = load_saved_network(spark, data_dir, "tags_start")
    curve = selection.validation_curve(
        train_rows(examples), held_out_rows(examples), initial_network, every=5
    )
    rows = _save_best_model(spark, "iteration", curve, "tags_best_snapshot")
    return report_table(
        spark,
        rows,
        f"iteration int, train_rows bigint, {_RESULT}, test_error double, chosen boolean",
    )


def _save_best_model(
    spark: SparkSession, key: str, trials: Mapping[int, Trial], model_name: str
) -> list[dict]:
    best = selection.best_trial(trials.values())
    save_output_network(spark, best.fit.network, model_name)
    return [
        {key: trial_id, "chosen": trial is best, **trial.report()}
        for trial_id, trial in trials.items()
    ]
