"""Filter, validate, reshape and join examples before training or scoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    col,
    concat,
    count,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from layerloom.functions import vectors as V
from layerloom.operators.joins import latest_per_key

# A digit is a 28 x 28 greyscale image with a label from 0 to 9.
DIGIT_PIXELS = 784
DIGIT_CLASSES = 10

STATUS_GOOD = "good"


def filter_complete_images(images: DataFrame, width: int = DIGIT_PIXELS) -> DataFrame:
    """Return the rows with exactly ``width`` finite ``pixels``."""
    return images.filter(V.is_finite_vector("pixels", width))


def filter_valid_labels(df: DataFrame, num_classes: int = DIGIT_CLASSES) -> DataFrame:
    return df.filter(col("label").between(0, num_classes - 1))


def with_one_hot_target(df: DataFrame, num_classes: int = DIGIT_CLASSES) -> DataFrame:
    """Keep the rows with a valid ``label`` and add its one-hot encoding as ``target``."""
    return filter_valid_labels(df, num_classes).withColumn(
        "target", V.one_hot("label", num_classes)
    )


def is_trainable(input_width: int, output_width: int) -> Column:
    """Check that ``features`` is finite, ``target`` is within [0, 1] and both have the given widths."""
    is_valid_target = (array_size("target") == output_width) & V.all_within(
        "target", 0, 1
    )
    return V.is_finite_vector("features", input_width) & is_valid_target


def filter_complete_predictions(
    log: DataFrame, num_classes: int = DIGIT_CLASSES
) -> DataFrame:
    """Return the rows whose ``prediction`` has one finite score per class."""
    return log.filter(V.is_finite_vector("prediction", num_classes))


def is_usable_scan(width: int = DIGIT_PIXELS) -> Column:
    return V.holds(col("vec.width") == width) & V.is_valid_vec("vec")


def count_examples_by_verdict(examples: DataFrame, strict: bool = False) -> DataFrame:
    """Count each task's examples by first failed check (missing, width, not_finite, range), or good if none fails.

    A task's expected widths are its most frequent (input, output) pair, with ties going to the smaller pair.
    The table is scanned once and aggregated to a few rows per task before those widths are chosen.
    With ``strict``, raises ``ValueError`` if any example is invalid.
    """
    is_non_empty = V.is_non_empty("features") & V.is_non_empty("target")
    value_verdict = (
        when(~is_non_empty, "missing")
        .when(~(V.all_finite("features") & V.all_finite("target")), "not_finite")
        .when(~V.all_within("target", 0, 1), "range")
        .otherwise(STATUS_GOOD)
    )
    counts_df = examples.groupBy(
        "task",
        when(is_non_empty, _widths_struct()).alias("widths"),
        value_verdict.alias("by_values"),
    ).agg(count("*").alias("n"), F.min("example_id").alias("first_example_id"))
    frequency = F.sum("n").over(Window.partitionBy("task", "widths"))
    ranked_df = counts_df.withColumn(
        "rank", when(isnotnull("widths"), struct(-frequency, "widths"))
    )
    expected_widths = F.min("rank").over(Window.partitionBy("task"))["widths"]
    report_df = (
        ranked_df.withColumn(
            "verdict",
            when(col("widths") != expected_widths, "width").otherwise(col("by_values")),
        )
        .groupBy("task", "verdict")
        .agg(F.sum("n").alias("n"), F.min("first_example_id").alias("first_example_id"))
    )
    if strict and (failure := report_df.filter(col("verdict") != STATUS_GOOD).first()):
        raise ValueError(
            f"example {failure.first_example_id} of task {failure.task!r} has the fault {failure.verdict!r}"
        )
    return report_df


def task_widths(examples: DataFrame) -> DataFrame:
    """Return each task's first example widths, row count and width mismatch count, ignoring empty examples."""
    counts_df = (
        examples.filter(V.is_non_empty("features") & V.is_non_empty("target"))
        .groupBy("task", _widths_struct().alias("widths"))
        .agg(count("*").alias("n"), F.min("example_id").alias("first_example_id"))
    )
    tasks_df = counts_df.groupBy("task").agg(
        min_by(struct("widths", "n"), "first_example_id").alias("first"),
        F.sum("n").alias("n"),
    )
    return tasks_df.select(
        "task",
        "first.widths.*",
        "n",
        (col("n") - col("first.n")).alias("other_width_rows"),
    )


def build_topology(hidden_widths: Sequence[int]) -> Column:
    """Build a topology array from ``input_width``, any hidden layer widths and ``output_width``."""
    return array("input_width", *map(lit, hidden_widths), "output_width")


def pack(examples: DataFrame) -> DataFrame:
    """Replace ``features`` and ``target`` with ``input_size`` and one ``packed`` vector, dropping invalid rows."""
    is_valid = (
        V.is_non_empty("features")
        & V.is_non_empty("target")
        & V.all_finite("features")
        & V.all_finite("target")
    )
    packed_cols = {
        "input_size": array_size("features"),
        "packed": concat("features", "target"),
    }
    return examples.filter(is_valid).withColumns(packed_cols).drop("features", "target")


def unpack(packed: DataFrame) -> DataFrame:
    """Reverse ``pack``, dropping rows with non-finite values or an empty ``features`` or ``target`` part."""
    input_size = col("input_size")
    length = array_size("packed")
    unpacked_cols = {
        "features": F.slice("packed", 1, input_size),
        "target": F.slice("packed", input_size + 1, length - input_size),
    }
    is_valid = (input_size >= 1) & (input_size < length) & V.all_finite("packed")
    return (
        packed.filter(is_valid).withColumns(unpacked_cols).drop("input_size", "packed")
    )


def densify(df: DataFrame) -> DataFrame:
    """Add the validity flag ``sound`` and, for a valid ``vec``, its dense ``features`` and ``nonzeros`` count."""
    is_valid = col("sound")
    return df.withColumn("sound", V.is_valid_vec("vec")).withColumns(
        {
            "features": when(is_valid, V.dense_values("vec")),
            "nonzeros": when(is_valid, array_size(array_remove("vec.vals", 0.0))),
        }
    )


def join_latest_labels(scans: DataFrame, labels: DataFrame) -> DataFrame:
    """Join each usable scan to its latest valid label, and add dense ``features`` and a ``target``.

    Both sides are deduplicated by ``scan_id`` before the join, and vectors stay sparse until after it.
    """
    usable_scans = (
        scans.filter(is_usable_scan())
        .select("scan_id", "vec")
        .dropDuplicates(["scan_id"])
    )
    latest_labels = latest_per_key(
        filter_valid_labels(labels), ["scan_id"], ["labelled_at", "label"]
    )
    joined_df = usable_scans.join(latest_labels.select("scan_id", "label"), "scan_id")
    return with_one_hot_target(joined_df).withColumn("features", V.dense_values("vec"))


def join_prediction_labels(predictions: DataFrame, images: DataFrame) -> DataFrame:
    """Join stored predictions to their image's ``label`` and add its ``target``, without reading ``pixels``."""
    return with_one_hot_target(
        predictions.join(images.select("image_id", "label"), "image_id")
    )


def _widths_struct() -> Column:
    return struct(
        array_size("features").alias("input_width"),
        array_size("target").alias("output_width"),
    )
