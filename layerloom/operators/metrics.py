"""Evaluation metrics for scored rows.

Each operator reads a subset of ``label``, ``prediction``, ``predicted_class`` and ``squared_error``.
The *error rate* is the mean of each row's summed squared error, not the misclassification rate, which
is one minus the *accuracy*. Rows are always aggregated before they are ranked or windowed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    avg,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    explode,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    percentile,
    percentile_approx,
    posexplode,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from layerloom.functions import vectors as V
from layerloom.functions.draws import poisson_count, uniform_draw
from layerloom.operators.examples import DIGIT_CLASSES
from layerloom.session import ship_package
from layerloom.sources.folders import checkpoint_dataframe


def is_correct() -> Column:
    return col("predicted_class") == col("label")


def error_summary(scored: DataFrame, by: Sequence[str | Column] = ()) -> DataFrame:
    """Aggregate ``n``, ``total_error``, ``error_rate`` and ``accuracy``. Null errors count as ``skipped``."""
    return scored.groupBy(*by).agg(
        count("squared_error").alias("n"),
        count_if(isnull("squared_error")).alias("skipped"),
        F.sum("squared_error").alias("total_error"),
        avg("squared_error").alias("error_rate"),
        count_if(is_correct()).alias("correct"),
        avg(is_correct().cast("double")).alias("accuracy"),
    )


def decode(predictions: DataFrame) -> DataFrame:
    """Add ``predicted_class``, ``top_score`` and ``margin``; all null unless the scores are finite."""
    decoded_cols = {
        "predicted_class": V.top_class("prediction"),
        "top_score": array_max("prediction"),
        "margin": V.top_margin("prediction"),
    }
    is_finite = V.all_finite("prediction")
    return predictions.withColumns(
        {name: when(is_finite, expr) for name, expr in decoded_cols.items()}
    )


def confusion(
    scored: DataFrame, by: Sequence[str] = (), num_classes: int = DIGIT_CLASSES
) -> DataFrame:
    """Return ``n`` and ``label_share`` for every cell of each group's confusion matrix, including zero counts."""
    grid_df = _confusion_cells(scored, by).withColumn(
        "label", _explode_classes(num_classes)
    )
    grid_df = grid_df.withColumn("predicted_class", _explode_classes(num_classes))
    n = _sum_cell_counts(
        lambda cell: (cell.label == col("label"))
        & (cell.predicted_class == col("predicted_class"))
    )
    support = _sum_cell_counts(lambda cell: cell.label == col("label"))
    return grid_df.select(
        *by,
        "label",
        "predicted_class",
        n.alias("n"),
        try_divide(n, support).alias("label_share"),
    )


def class_metrics(
    scored: DataFrame, by: Sequence[str] = (), num_classes: int = DIGIT_CLASSES
) -> DataFrame:
    """Return counts, precision, recall and F1 per group and ``class_no``. A zero denominator yields null."""
    class_no = col("class_no")
    counts_df = (
        _confusion_cells(scored, by)
        .withColumn("class_no", _explode_classes(num_classes))
        .select(
            *by,
            class_no,
            _sum_cell_counts(lambda cell: cell.label == class_no).alias("labelled"),
            _sum_cell_counts(lambda cell: cell.predicted_class == class_no).alias(
                "predicted"
            ),
            _sum_cell_counts(
                lambda cell: (cell.label == class_no)
                & (cell.predicted_class == class_no)
            ).alias("correct"),
        )
    )
    return counts_df.selectExpr(
        "*",
        "try_divide(correct, predicted) AS class_precision",
        "try_divide(correct, labelled) AS class_recall",
        "try_divide(2 * correct, labelled + predicted) AS f1",
    )


def top_k_hits(
    scored: DataFrame, by: Sequence[str] = (), num_classes: int = DIGIT_CLASSES
) -> DataFrame:
    """Compute top-k accuracy for each ``k``: how often the label is among the ``k`` highest-scoring classes."""
    rank_counts_df = scored.groupBy(
        *by, V.class_rank("prediction", "label").alias("rank")
    ).count()
    hit_count = when(col("rank") <= col("k"), col("count")).otherwise(0)
    return (
        rank_counts_df.withColumn("k", explode(sequence(lit(1), lit(num_classes))))
        .groupBy(*by, "k")
        .agg(F.sum("count").alias("n"), F.sum(hit_count).alias("hits"))
        .withColumn("accuracy", col("hits") / col("n"))
    )


def class_auc(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC per group and ``class_no``, counting ties as one half.

    Rows are aggregated by score, range-partitioned and scanned in order within each partition, so no task
    needs a whole curve. A positive outranks the lower-scoring negatives in its own partition and all
    negatives in earlier partitions.
    """
    ship_package(scored.sparkSession)
    curve_keys = [*by, "class_no"]
    is_positive = col("label") == col("class_no")
    positives = col("positives")
    negatives = col("negatives")
    points_df = (
        scored.select(*by, "label", posexplode("prediction").alias("class_no", "score"))
        .groupBy(*curve_keys, "score")
        .agg(
            count_if(is_positive).alias("positives"),
            count_if(~is_positive).alias("negatives"),
        )
        .repartitionByRange(*curve_keys, "score")
        .sortWithinPartitions(*curve_keys, "score")
        .select(
            *curve_keys,
            positives,
            negatives,
            (positives * (negatives / 2)).alias("wins"),
        )
    )

    def merge_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if segments := [_merge_roc_segments(batch, curve_keys) for batch in batches]:
            yield _merge_roc_segments(pa.concat_batches(segments), curve_keys)

    segments_df = points_df.mapInArrow(
        merge_partition, points_df.schema.toNullable()
    ).withColumn("slice", spark_partition_id())
    prior_negatives = (
        F.sum(negatives).over(Window.partitionBy(*curve_keys).orderBy("slice"))
        - negatives
    ).cast("double")
    sum_exprs = (F.sum(name).alias(name) for name in ("positives", "negatives", "wins"))
    totals_df = (
        segments_df.withColumn("wins", col("wins") + positives * prior_negatives)
        .groupBy(*curve_keys)
        .agg(*sum_exprs)
    )
    auc = try_divide("wins", positives.cast("double") * negatives)
    return totals_df.select(*curve_keys, positives, negatives, auc.alias("auc"))


def reject_curve(scored: DataFrame, step_percent: int = 5) -> DataFrame:
    """Compute coverage and accuracy when accepting only rows whose top score reaches ``threshold_percent``."""
    thresholds = sequence(lit(0), lit(99), lit(step_percent))
    top_scores_df = scored.select(
        array_max("prediction").alias("top"), is_correct().alias("right")
    )
    is_accepted = col("top") >= col("threshold_percent") / 100
    counts_df = (
        top_scores_df.withColumn("threshold_percent", explode(thresholds))
        .groupBy("threshold_percent")
        .agg(
            count("*").alias("n"),
            count_if(is_accepted).alias("accepted"),
            count_if(is_accepted & col("right")).alias("correct"),
        )
    )
    thresholds_df = scored.sparkSession.tvf.explode(thresholds).toDF(
        "threshold_percent"
    )
    return (
        thresholds_df.join(counts_df, "threshold_percent", "left")
        .fillna(0)
        .selectExpr(
            "threshold_percent",
            "accepted",
            "correct",
            "try_divide(accepted, n) AS coverage",
            "try_divide(correct, accepted) AS accuracy",
        )
    )


def error_shares(scored: DataFrame, key: str) -> DataFrame:
    """Return the error summary per non-null ``key``, with its ``error_share`` of the total across those keys."""
    summary_df = checkpoint_dataframe(
        error_summary(scored.filter(isnotnull(key)), [key])
    )
    return summary_df.withColumn(
        "error_share",
        try_divide("total_error", summary_df.select(F.sum("total_error")).scalar()),
    )


def error_trend(scored: DataFrame, date_col: str, days: int = 7) -> DataFrame:
    """Return the error summary per date, with ``trailing_error_rate`` over the ``days`` calendar days ending on it."""
    is_same_day = col("lag") == 0
    return (
        error_summary(scored, [date_col])
        .withColumn("lag", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(date_add(date_col, "lag").alias(date_col))
        .agg(
            *(
                F.max(when(is_same_day, col(name))).alias(name)
                for name in ("n", "error_rate", "accuracy")
            ),
            (F.sum("total_error") / F.sum("n")).alias("trailing_error_rate"),
        )
        .filter(isnotnull("n"))
    )


def top_error_rows(scored: DataFrame, by: Sequence[str], key: str, k: int) -> DataFrame:
    """Return each group's top ``k`` rows by error, with their rank as ``place``.

    Errors are compared to 9 decimals, and ties go to the lowest ``key``. Spark applies the row number limit
    within each task before the shuffle, so a hot group does not skew it.
    """
    window = Window.partitionBy(*by).orderBy(F.round("squared_error", 9).desc(), key)
    return scored.withColumn("place", row_number().over(window)).filter(
        col("place") <= k
    )


def error_quantiles(
    scored: DataFrame,
    by: Sequence[str],
    percents: Sequence[int],
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate ``error_quantile`` per group and ``pct`` with a mergeable sketch, to within ``n / accuracy`` ranks."""
    estimates = percentile_approx(
        "squared_error", [percent / 100 for percent in percents], accuracy
    )
    quantiles_df = scored.groupBy(*by).agg(
        count("*").alias("n"), estimates.alias("estimates")
    )
    quantile_map = map_from_arrays(lit(list(percents)), "estimates")
    return quantiles_df.select(
        *by, "n", explode(quantile_map).alias("pct", "error_quantile")
    )


def error_interval(
    scored: DataFrame,
    by: Sequence[str],
    key: str,
    num_resamples: int = 200,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Return the exact ``n`` and ``error_rate`` per group, with a confidence interval (``error_low``, ``error_high``).

    Uses the Poisson bootstrap. A row's weight in each resample comes from a hash of its unique ``key``, so all
    resamples are aggregated in one pass without shuffling input rows. Resample 0 is the original data.
    """
    is_original = col("resample") == 0
    weighted_df = (
        scored.select(*by, key, "squared_error")
        .withColumn("resample", explode(sequence(lit(0), lit(num_resamples))))
        .withColumn("draw", uniform_draw(seed, key, "resample"))
        .withColumn("times", when(is_original, 1).otherwise(poisson_count(col("draw"))))
    )
    rates_df = weighted_df.groupBy(*by, "resample").agg(
        F.sum("times").alias("n"),
        try_divide(F.sum(col("times") * col("squared_error")), F.sum("times")).alias(
            "error_rate"
        ),
    )
    resampled_rate = when(~is_original, col("error_rate"))
    tail_probability = (1 - confidence) / 2
    return rates_df.groupBy(*by).agg(
        *(
            F.max(when(is_original, col(name))).alias(name)
            for name in ("n", "error_rate")
        ),
        percentile(resampled_rate, tail_probability).alias("error_low"),
        percentile(resampled_rate, 1 - tail_probability).alias("error_high"),
    )


def _confusion_cells(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Collect each group's nonzero confusion matrix ``cells`` into one row, with at most one cell per class pair."""
    counts_df = scored.groupBy(*by, "label", "predicted_class").agg(
        count("*").alias("n")
    )
    return counts_df.groupBy(*by).agg(
        collect_list(struct("label", "predicted_class", "n")).alias("cells")
    )


def _sum_cell_counts(condition) -> Column:
    return aggregate(
        F.filter("cells", condition),
        lit(0).cast("bigint"),
        lambda total, cell: total + cell.n,
    )


def _explode_classes(num_classes: int) -> Column:
    return explode(sequence(lit(0), lit(num_classes - 1)))


def _merge_roc_segments(
    segments: pa.RecordBatch, curve_keys: list[str]
) -> pa.RecordBatch:
    """Merge each ROC curve's consecutive segments into one, adding cross-segment concordant pairs to ``wins``."""
    indexed = pa.table(segments.select(curve_keys)).append_column(
        "_row", pa.array(np.arange(segments.num_rows))
    )
    starts = np.sort(
        indexed.group_by(curve_keys, use_threads=False).aggregate([("_row", "min")])[
            "_row_min"
        ]
    )
    positives, negatives, wins = (
        segments[name].to_numpy() for name in ("positives", "negatives", "wins")
    )
    prior_negatives = np.cumsum(negatives) - negatives
    prior_negatives -= np.repeat(
        prior_negatives[starts], np.diff(starts, append=len(prior_negatives))
    )
    wins = wins + positives * prior_negatives.astype(float)
    sums = (np.add.reduceat(values, starts) for values in (positives, negatives, wins))
    return pa.record_batch(
        [*segments.select(curve_keys).take(starts).columns, *sums],
        segments.schema.names,
    )
