"""Queries that train on each site's own gauge examples."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from layerloom.jobs.site_models import retrain_and_promote
from layerloom.network import Network
from layerloom.plans.inputs import (
    SEED,
    TASK_WIDTHS,
    held_out_rows,
    load_saved_network,
    task_examples,
    train_rows,
)
from layerloom.sources.folders import output_folder
from layerloom.sources.models import save_weight_tables
from layerloom.sources.tables import read_table, report_table
from layerloom.training.optimizers import constant_steps, lbfgs
from layerloom.training.sites import run_federated_averaging, fit_sites


def train_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a network with 4 hidden nodes from scratch for each site and save the models as a weight table."""
    models = fit_sites(
        _gauge_examples(spark, data_dir), Network.random([4, 4, 1], SEED), lbfgs
    )
    save_weight_tables(models, ["site_id"], output_folder(spark, "site-models"))
    return models.selectExpr(
        "site_id", "n AS train_rows", "weights", "final_loss AS train_loss"
    )


def fine_tune_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the base gauge model per site for 20 steps of size 2 and save the models as a weight table."""
    optimizer = partial(constant_steps, steps=20, step_size=2.0)
    models = fit_sites(
        _gauge_examples(spark, data_dir),
        load_saved_network(spark, data_dir, "gauge_base"),
        optimizer,
    )
    save_weight_tables(models, ["site_id"], output_folder(spark, "site-models"))
    return models.drop("topology")


def model_averaging_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the global gauge model and its loss over five federated averaging rounds of four local steps each."""
    initial_network = load_saved_network(spark, data_dir, "gauge_base")
    history = run_federated_averaging(
        _gauge_examples(spark, data_dir),
        initial_network,
        merges=5,
        steps=4,
        step_size=2.0,
    )
    rows = (
        {"round_no": round_no, "weights": network.weights, "loss": loss}
        for round_no, (network, loss) in enumerate(history)
    )
    return report_table(spark, rows, "round_no int, weights array<double>, loss double")


def retrain_and_promote_site_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continue training each site's current model and publish the new version if it improves on held-out data."""
    examples = task_examples(spark, data_dir, "gauge")
    path = output_folder(spark, "published-site-models")
    site_tables = read_table(spark, data_dir, "site_models"), read_table(
        spark, data_dir, "site_weights"
    )
    return retrain_and_promote(
        train_rows(examples),
        held_out_rows(examples),
        *site_tables,
        path,
        TASK_WIDTHS["gauge"],
    )


def _gauge_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_rows(task_examples(spark, data_dir, "gauge"))
