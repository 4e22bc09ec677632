"""Queries for model weight initialisation, validation, layout conversion and persistence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    col,
    count,
    create_map,
    explode,
    get,
    lit,
)

from layerloom.functions.topology import initial_weight_bound
from layerloom.jobs import site_models
from layerloom.operators import weights as W
from layerloom.operators.examples import task_widths, build_topology
from layerloom.operators.scoring import predict_with_row_model
from layerloom.plans.inputs import SEED
from layerloom.sources.folders import output_folder
from layerloom.sources.models import load_weight_tables, save_weight_tables
from layerloom.sources.tables import read_table, write_and_read
from layerloom.training.fitting import generate_seed


def init_weights_seeded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate deterministic initial weights for each site model's topology, seeded by model ID."""
    return W.random_weights(
        read_table(spark, data_dir, "site_models"), ["model_id"], col("model_id")
    )


def init_weights_from_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate deterministic initial weights per task, with 100 hidden nodes and inferred input and output widths."""
    return W.random_weights(_task_topologies(spark, data_dir), ["task"], lit(SEED))


def init_weights_unseeded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise each task's weights twice with fresh seeds, write the weight table and summarise it per layer."""
    seeds = create_map(lit(1), lit(generate_seed()), lit(2), lit(generate_seed()))
    seeded_topologies = _task_topologies(spark, data_dir).select(
        "*", explode(seeds).alias("draw_no", "seed")
    )
    weights = W.random_weights(
        seeded_topologies, ["task", "draw_no", "seed"], col("seed")
    )
    saved_weights = write_and_read(weights, output_folder(spark, "start-weights"))
    return saved_weights.groupBy("task", "draw_no", "layer").agg(
        count("*").alias("parameter_count"),
        initial_weight_bound(F.max("src")).alias("bound"),
        F.min("weight").alias("min_weight"),
        F.max("weight").alias("max_weight"),
        avg("weight").alias("mean_weight"),
    )


def check_model_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model's expected and actual weight counts and its validation status."""
    validated_models = W.validate_model_sizes(
        read_table(spark, data_dir, "flat_models")
    )
    return validated_models.select(
        "model_name", "expected_count", "actual_count", "verdict"
    )


def check_weight_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unexpected and non-finite weight rows for each site model."""
    return W.audit_weights(*_read_site_tables(spark, data_dir), ["model_id"])


def unroll_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the valid saved models into one row per weight or bias."""
    return W.explode_weights(read_table(spark, data_dir, "flat_models"), ["model_name"])


def roll_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each complete site model's weight rows into a flat vector."""
    versions, weights = _read_site_tables(spark, data_dir)
    return W.collect_weights(
        versions.select("model_id", "topology"), weights, ["model_id"]
    )


def weights_by_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one vector per layer of each valid saved model, with weights followed by biases."""
    return W.layer_weights(
        read_table(spark, data_dir, "flat_models"), ["model_name"]
    ).drop("first_pos")


def save_and_load_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the valid models through weight tables and run each on an input with all features set to 0.5."""
    path = output_folder(spark, "models")
    save_weight_tables(read_table(spark, data_dir, "flat_models"), ["model_name"], path)
    loaded_models = load_weight_tables(spark, ["model_name"], path)
    with_features = loaded_models.withColumn(
        "features", array_repeat(lit(0.5), get("topology", 0))
    )
    return predict_with_row_model(with_features, into="probe_output").drop("features")


def publish_latest_site_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the model versions in two batches and return the latest complete model for each site."""
    versions, weights = _read_site_tables(spark, data_dir)
    path = output_folder(spark, "current-site-models")
    for batch in versions.randomSplit([0.5, 0.5], SEED):
        site_models.publish(batch, weights, path)
    return site_models.current_models(spark, path).read()


def _task_topologies(spark: SparkSession, data_dir: str) -> DataFrame:
    tasks = task_widths(read_table(spark, data_dir, "vector_examples"))
    return tasks.select("task", build_topology([100]).alias("topology"))


def _read_site_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "site_models"), read_table(
        spark, data_dir, "site_weights"
    )
