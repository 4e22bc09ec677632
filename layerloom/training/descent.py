"""Gradient descent: full-batch training, daily incremental training and step size selection."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from layerloom.batches import FEATURES, VectorColumn
from layerloom.functions.time import utc_day_number
from layerloom.network import Network
from layerloom.sources.tables import report_table
from layerloom.training.dataset import EvaluationRequest, TrainingSet
from layerloom.training.optimizers import LossEvaluation, constant_steps


def run_gradient_descent(
    examples: DataFrame,
    start: Network,
    steps: int,
    step_size: float,
    inputs: VectorColumn = FEATURES,
) -> tuple[Network, DataFrame]:
    """Run full-batch gradient descent. Return the trained network and the loss and norms after 0, 1, ... steps.

    If there are no examples, the network is unchanged and the history is empty.
    """
    history = []

    def record_step(result: LossEvaluation) -> None:
        norms = {
            "gradient_norm": np.linalg.norm(result.gradient),
            "weight_norm": np.linalg.norm(result.network.weights),
        }
        history.append({"step_no": len(history), "loss": result.loss, **norms})

    with TrainingSet(examples, inputs) as dataset:
        trained = (
            dataset.fit(constant_steps(start, steps, step_size, record_step)).network
            if dataset.rows()
            else start
        )
    schema = "step_no int, loss double, gradient_norm double, weight_norm double"
    return trained, report_table(examples.sparkSession, history, schema)


def losses_along_gradient(
    examples: DataFrame,
    network: Network,
    step_sizes: Sequence[float],
    inputs: VectorColumn = FEATURES,
) -> list[float]:
    """Return the loss after one gradient step of each size, or an empty list if there are no examples.

    This takes two passes regardless of the number of step sizes.
    """
    with TrainingSet(examples, inputs) as dataset:
        if not dataset.rows():
            return []
        (baseline,) = dataset.evaluate([EvaluationRequest(network)])
        return dataset.losses(
            [EvaluationRequest(baseline.stepped(size)) for size in step_sizes]
        )


def run_daily_gradient_descent(
    examples: DataFrame, start: Network, time_column: str, step_size: float
) -> DataFrame:
    """Take one gradient step on each UTC day's rows, in date order. Rows with a null timestamp are skipped.

    Return one row per ``day`` with its row count ``n``, the loss before and after the step, and the updated
    weights. A single pass computes both a day's gradient and the previous day's post-step loss.
    """
    timestamped = examples.filter(isnotnull(time_column))
    history = []
    network = start
    post_step_requests = []
    with TrainingSet(timestamped, group=utc_day_number(time_column)) as dataset:
        for day, num_rows in dataset.group_rows.items():
            current, *previous = dataset.evaluate(
                [EvaluationRequest(network, [day]), *post_step_requests]
            )
            if previous:
                history[-1]["loss_after"] = previous[0].loss
            network = current.stepped(step_size)
            post_step_requests = [EvaluationRequest(network, [day])]
            history.append(
                {
                    "day": day,
                    "n": num_rows,
                    "loss_before": current.loss,
                    "weights": network.weights,
                }
            )
        if history:
            (history[-1]["loss_after"],) = dataset.losses(post_step_requests)
    schema = "day date, n bigint, loss_before double, loss_after double, weights array<double>"
    return report_table(examples.sparkSession, history, schema)
