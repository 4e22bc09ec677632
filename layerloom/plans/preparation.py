"""Queries that validate and reshape examples and join them with labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, posexplode

from layerloom.functions.topology import parameter_count
from layerloom.operators import examples as E
from layerloom.plans.inputs import labelled_scans, unpacked_examples
from layerloom.sources.tables import read_table


def validate_training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count examples by task and validation status: valid, missing, wrong width, non-finite or out of range."""
    return E.count_examples_by_verdict(read_table(spark, data_dir, "vector_examples"))


def infer_topology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each task's topology and parameter count from its first example, for 0, 1 and 2 hidden layers."""
    topologies = array(
        *(E.build_topology(hidden_widths) for hidden_widths in ([], [100], [32, 16]))
    )
    tasks = E.task_widths(read_table(spark, data_dir, "vector_examples"))
    task_topologies = tasks.select(
        "*", posexplode(topologies).alias("hidden_layers", "topology")
    )
    num_parameters = parameter_count("topology").alias("parameter_count")
    return task_topologies.select(
        "task", "hidden_layers", "topology", num_parameters, "n", "other_width_rows"
    )


def pack_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each complete example's features and target, in that order, into one vector."""
    return E.pack(read_table(spark, data_dir, "vector_examples")).select(
        "example_id", "input_size", "packed"
    )


def unpack_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the valid packed vectors and split each into features and target."""
    return unpacked_examples(spark, data_dir)


def densify_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate scans and convert them to dense vectors, flagging invalid ones."""
    scans = read_table(spark, data_dir, "scan_feed").dropDuplicates(["scan_id"])
    return E.densify(scans).select("scan_id", "sound", "features", "nonzeros")


def pair_features_with_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training set by joining each valid scan with its latest valid label."""
    return labelled_scans(spark, data_dir).select(
        "scan_id", "label", "features", "target"
    )
