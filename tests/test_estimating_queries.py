"""Check that queries using sampling, sketches or random initialisation stay within their statistical bounds."""

from math import ceil, floor, sqrt

import numpy as np
import pytest

from layerloom.plans import evaluation, evaluation_sql, gradients, gradients_sql, models
from layerloom.session import overridden
from tests import brute_force as plain
from tests.comparing import run_sql

ALTERNATE_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": "7",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def collect_deterministic_rows(spark, query, data_dir):
    rows = sorted(query(spark, data_dir).collect())
    with overridden(spark, ALTERNATE_PARTITION_CONF):
        rerun_rows = sorted(query(spark, data_dir).collect())
    assert [tuple(row) for row in rerun_rows] == [
        pytest.approx(tuple(row), abs=1e-12) for row in rows
    ]
    return rows


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    statement = f"WITH {evaluation_sql.SCORED_IMAGES} SELECT label, squared_error FROM scored ORDER BY squared_error"
    rows_by_label = plain.group_rows_by(
        run_sql(statement, data_dir).to_pylist(), lambda row: row["label"]
    )
    rows = sorted(evaluation.approx_error_quantiles(spark, data_dir).collect())
    expected = [
        (label, pct, len(label_rows))
        for label, label_rows in rows_by_label.items()
        for pct in (50, 90, 99)
    ]
    assert [row[:3] for row in rows] == expected
    for label, pct, n, estimate in rows:
        min_rank = max(floor(n * (pct - 0.5) / 100), 1)
        max_rank = min(ceil(n * (pct + 0.5) / 100) + 1, n)
        assert rows_by_label[label][min_rank - 1]["squared_error"] - 1e-12 <= estimate
        assert estimate <= rows_by_label[label][max_rank - 1]["squared_error"] + 1e-12


def test_sampled_gradient_approximates_full_gradient(spark, data_dir):
    examples_sql = (
        f"({gradients_sql.EXAMPLE_GRADIENTS}) JOIN vector_examples USING (example_id)"
    )
    example_grads = np.array(
        run_sql(f"FROM {examples_sql} WHERE folder = 'train'", data_dir)[
            "gradient"
        ].to_pylist()
    )
    rows = collect_deterministic_rows(spark, gradients.sampled_gradient, data_dir)
    sample_size = rows[0].sample_rows
    assert [row[:3] for row in rows] == [
        (pos, len(example_grads), sample_size) for pos in range(123)
    ]
    assert (
        abs(sample_size - len(example_grads) / 10)
        <= 5 * sqrt(0.09 * len(example_grads)) + 1
    )
    distance = np.linalg.norm(
        [row.gradient for row in rows] - example_grads.mean(axis=0)
    )
    assert distance <= 4 * sqrt(example_grads.var(axis=0).sum() / sample_size)


def test_empty_sample_returns_null_gradient(spark, empty_dir):
    assert sorted(gradients.sampled_gradient(spark, empty_dir).collect()) == [
        (pos, 0, 0, None) for pos in range(123)
    ]


def test_bootstrap_interval_matches_normal_approximation(spark, data_dir):
    pairs = run_sql(evaluation_sql.PAIR_PREDICTIONS_WITH_TARGETS, data_dir).to_pylist()
    rows = collect_deterministic_rows(
        spark, evaluation.bootstrap_error_interval, data_dir
    )
    for row, (run, run_pairs) in zip(
        rows,
        plain.group_rows_by(pairs, lambda pair: pair["run_name"]).items(),
        strict=True,
    ):
        errors = np.array([pair["squared_error"] for pair in run_pairs])
        assert (
            row[:3] == (run, len(errors), pytest.approx(errors.mean()))
            and row.error_low <= row.error_high
        )
        if len(errors) >= 100:
            std_error = errors.std() / sqrt(len(errors))
            assert row[3:] == pytest.approx(
                errors.mean() + std_error * np.array([-1.96, 1.96]), abs=std_error
            )


def test_unseeded_initialisations_differ_and_span_weight_range(spark, data_dir):
    rows = models.init_weights_unseeded(spark, data_dir).collect()
    layers = (
        models.init_weights_from_data(spark, data_dir)
        .groupBy("task", "layer")
        .agg({"*": "count"})
        .collect()
    )
    expected = [
        (task, draw, layer, count) for task, layer, count in layers for draw in (1, 2)
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert len({(row.task, row.mean_weight) for row in rows}) == len(rows)
    for _, _, layer, count, bound, min_weight, max_weight, mean_weight in rows:
        assert bound == pytest.approx(2.4 / (count / 100 if layer == 1 else 101))
        assert (
            -bound <= min_weight <= -0.7 * bound and 0.7 * bound <= max_weight <= bound
        )
        assert abs(mean_weight) <= 3 * bound / sqrt(count)
