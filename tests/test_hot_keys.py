"""Data skew tests: hot keys are distributed across tasks without changing results."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, sin, spark_partition_id, when

from layerloom.jobs.site_models import score_as_of
from layerloom.operators import joins, weights
from layerloom.operators.examples import join_prediction_labels
from layerloom.operators.metrics import class_auc
from layerloom.session import overridden
from layerloom.streaming.monitoring import aggregate_daily_errors


@pytest.fixture(autouse=True)
def many_slices(spark):
    settings = {
        "spark.sql.shuffle.partitions": "23",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, settings):
        yield


@pytest.mark.parametrize("broadcast_bound", [1000, 0])
def test_as_of_join_forward_fills_versions_across_partitions(
    spark, monkeypatch, broadcast_bound
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_bound)
    rng = np.random.default_rng(3)
    events = [
        (i, int(rng.choice([1, 1, 1, 2, 3])), int(rng.choice([50, rng.integers(100)])))
        for i in range(600)
    ]
    events += [(600, None, 50), (601, 1, None), (602, None, None)]
    versions = [
        (10, 1, 20),
        (11, 1, 50),
        (12, 1, 50),
        (5, 1, 90),
        (13, 3, 0),
        (14, 4, 0),
        (15, None, 0),
        (16, 2, None),
    ]
    joined_df = joins.as_of_join(
        spark.createDataFrame(events, "id int, site int, at int"),
        spark.createDataFrame(versions, "version int, site int, saved int"),
        "site",
        event_id="id",
        event_time="at",
        version_id="version",
        version_time="saved",
    )

    def get_version_as_of(site, event_time):
        candidates = [
            (saved_at, version)
            for version, version_site, saved_at in versions
            if None not in (site, event_time, saved_at) and version_site == site
        ]
        return max(
            (entry for entry in candidates if entry[0] <= event_time),
            default=(None, None),
        )[1]

    assert sorted(joined_df.collect()) == [
        (*event, get_version_as_of(*event[1:])) for event in events
    ]


def test_auc_is_exact_across_partitions(spark):
    rng = np.random.default_rng(4)
    labels = rng.integers(2, size=900)
    scores = np.where(
        rng.random((900, 3)) < 1 / 3,
        0.5,
        0.5 + 1e-12 * (rng.normal(size=(900, 3)) + labels[:, None]),
    )
    scored_df = spark.createDataFrame(
        zip(labels.tolist(), scores.tolist()), "label int, prediction array<double>"
    )
    *auc_rows, no_positives_row = sorted(class_auc(scored_df).collect())
    assert no_positives_row == (2, 0, 900, None)
    for class_id, positives, negatives, auc in auc_rows:
        score_diffs = np.subtract.outer(
            scores[labels == class_id, class_id], scores[labels != class_id, class_id]
        )
        assert (positives, negatives) == score_diffs.shape
        assert auc == pytest.approx((np.sign(score_diffs).mean() + 1) / 2, abs=1e-14)


@pytest.mark.parametrize(
    "bound, strategy", [(3, "BroadcastHashJoin"), (2, "SortMergeJoin")]
)
def test_keys_are_broadcast_only_within_threshold(
    spark, monkeypatch, capsys, bound, strategy
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", bound)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_df = joins.filter_by_keys(spark.range(10), spark.range(8, 11))
        assert sorted(filtered_df.collect()) == [(8,), (9,)]
        filtered_df.explain()
    assert strategy in capsys.readouterr().out


def test_scoring_distributes_skewed_site_across_tasks(spark):
    examples_df = spark.range(0, 30_000, numPartitions=6).selectExpr(
        "id AS example_id",
        "if(id % 3 = 0, 0, id % 500) AS site_id",
        "7L AS recorded_at",
        "array(sin(id)) AS features",
    )
    keys_df = spark.range(500)
    versions_df = keys_df.selectExpr(
        "id AS model_id", "id AS site_id", "0L AS saved_at", "array(1, 1) AS topology"
    )
    weights_df = keys_df.selectExpr(
        "id AS model_id",
        "1 AS layer",
        "explode(array(0, 1)) AS src",
        "0 AS dst",
        "1D AS weight",
    )
    scored = (
        score_as_of(examples_df, versions_df, weights_df, input_width=1)
        .withColumn("task", spark_partition_id())
        .toArrow()
    )
    assert scored.num_rows == 30_000 and scored["model_id"].equals(scored["site_id"])
    assert np.bincount(scored["task"]).max() < 3_000


def test_joins_too_large_to_broadcast_use_aqe_skew_join(spark, monkeypatch, capsys):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 500)
    base_df = spark.range(0, 30_000, numPartitions=6)
    keys_df = spark.range(500)
    log_df = base_df.select(
        col("id").alias("log_id"), skewed_key.alias("image_id")
    ).dropDuplicates(["log_id"])
    log_df = log_df.selectExpr(
        "*",
        "'run' AS run_name",
        "timestamp_seconds(log_id) AS scored_at",
        "array_repeat(sin(log_id), 10) prediction",
    )
    images_df = keys_df.selectExpr("id AS image_id", "int(id % 10) AS label")
    versions_df = keys_df.selectExpr(
        "id AS model_id", "id AS site_id", "0L AS saved_at", "array(1, 1) AS topology"
    )
    weights_df = keys_df.selectExpr(
        "id AS model_id",
        "1 AS layer",
        "explode(array(0, 1)) AS src",
        "0 AS dst",
        "1D AS weight",
    )
    invalid_weights_df = base_df.select(
        skewed_key, lit(1), col("id").cast("int"), lit(1), sin("id")
    )
    query_builders = [
        lambda: join_prediction_labels(log_df, images_df),
        lambda: aggregate_daily_errors(log_df, images_df),
        lambda: weights.collect_weights(
            versions_df, weights_df.union(invalid_weights_df), ["model_id"]
        ),
        lambda: weights.audit_weights(
            versions_df, weights_df.union(invalid_weights_df), ["model_id"]
        ),
    ]
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with overridden(spark, skew_join_conf):
        for result_df in (build() for build in query_builders):
            result_df.collect()
            result_df.explain()
            assert "skew=true" in capsys.readouterr().out
