"""Compare the gradient descent queries with a brute-force reference on small tables with edge-case rows."""

import numpy as np
import pytest

from layerloom.plans import gradients, sites
from tests import brute_force as plain


@pytest.fixture(scope="module")
def digit_objective(awkward_dir):
    """Return the small digit model's weights and a hand-coded two-layer function for its loss and gradient."""
    rows, _ = plain.split(plain.labelled(plain.pictures(awkward_dir)))
    topology, initial_weights = plain.model(awkward_dir, "digits_small")
    inputs, targets = (
        np.array([row[name] for row in rows]) for name in ("features", "target")
    )

    def objective(weights):
        hidden = plain.outputs(topology[:2], weights, inputs)
        outputs = plain.outputs(topology, weights, inputs)
        output_delta = (outputs - targets) * outputs * (1 - outputs)
        hidden_delta = (
            output_delta
            @ weights[785 * 16 : -10].reshape(16, 10).T
            * hidden
            * (1 - hidden)
        )
        grads = [
            inputs.T @ hidden_delta,
            hidden_delta.sum(axis=0),
            hidden.T @ output_delta,
            output_delta.sum(axis=0),
        ]
        return plain.loss(topology, weights, rows), np.concatenate(
            grads, axis=None
        ) / len(rows)

    return initial_weights, objective


@pytest.fixture(scope="module")
def gauge_sites(awkward_dir):
    rows, _ = plain.split(plain.load_task_examples(awkward_dir, "gauge", 4, 1))
    return plain.group_rows_by(rows, lambda row: row["site_id"])


def test_gradient_descent(spark, awkward_dir, digit_objective):
    weights, objective = digit_objective
    for step_no, row in zip(
        range(11),
        sorted(gradients.gradient_descent(spark, awkward_dir).collect()),
        strict=True,
    ):
        loss, gradient = objective(weights)
        assert tuple(row) == pytest.approx(
            (step_no, loss, np.linalg.norm(gradient), np.linalg.norm(weights)), rel=1e-9
        )
        weights = weights - 0.5 * gradient


def test_step_size_scan(spark, awkward_dir, digit_objective):
    weights, objective = digit_objective
    losses = {
        power: objective(weights - 2.0**power * objective(weights)[1])[0]
        for power in range(-3, 7)
    }
    best_power = min(losses, key=losses.get)
    assert sorted(gradients.step_size_scan(spark, awkward_dir).collect()) == [
        (power, 2.0**power, pytest.approx(loss, rel=1e-9), power == best_power)
        for power, loss in losses.items()
    ]


def test_daily_batch_descent(spark, awkward_dir):
    topology, weights = plain.model(awkward_dir, "response_start")
    examples, _ = plain.split(plain.load_task_examples(awkward_dir, "response", 6, 3))
    examples_by_day = plain.group_rows_by(
        examples, lambda row: row["recorded_at"] and row["recorded_at"].date()
    )
    rows = sorted(gradients.daily_batch_descent(spark, awkward_dir).collect())
    for row, (day, batch) in zip(rows, examples_by_day.items(), strict=True):
        assert row[:3] == (
            day,
            len(batch),
            pytest.approx(plain.loss(topology, weights, batch), rel=1e-9),
        )
        weights = plain.run_gradient_descent(topology, weights, batch, 1, 1.0)
        assert [row.loss_after, *row.weights] == pytest.approx(
            [plain.loss(topology, weights, batch), *weights], rel=1e-9
        )


def test_fine_tune_per_site(spark, awkward_dir, gauge_sites):
    topology, base_weights = plain.model(awkward_dir, "gauge_base")
    rows = sorted(sites.fine_tune_per_site(spark, awkward_dir).collect())
    for row, (site, examples) in zip(rows, gauge_sites.items(), strict=True):
        tuned = plain.run_gradient_descent(topology, base_weights, examples, 20, 2.0)
        expected = [
            site,
            len(examples),
            plain.loss(topology, base_weights, examples),
            plain.loss(topology, tuned, examples),
            *tuned,
        ]
        assert [*row[:4], *row.weights] == pytest.approx(expected, rel=1e-9)


def test_model_averaging(spark, awkward_dir, gauge_sites):
    topology, global_weights = plain.model(awkward_dir, "gauge_base")
    site_examples = list(gauge_sites.values())
    for round_no, row in zip(
        range(6),
        sorted(sites.model_averaging_rounds(spark, awkward_dir).collect()),
        strict=True,
    ):
        expected = [
            round_no,
            plain.loss(topology, global_weights, sum(site_examples, [])),
            *global_weights,
        ]
        assert [row.round_no, row.loss, *row.weights] == pytest.approx(
            expected, rel=1e-9
        )
        local_weights = [
            plain.run_gradient_descent(topology, global_weights, examples, 4, 2.0)
            for examples in site_examples
        ]
        global_weights = np.average(
            local_weights, axis=0, weights=[len(examples) for examples in site_examples]
        )


@pytest.mark.parametrize(
    "query",
    [
        gradients.gradient_descent,
        gradients.step_size_scan,
        gradients.daily_batch_descent,
        sites.fine_tune_per_site,
        sites.model_averaging_rounds,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
