"""Train a single network with full-batch L-BFGS, and evaluate networks on held-out rows."""

from __future__ import annotations

import secrets
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from layerloom.batches import FEATURES, TARGET, VectorColumn
from layerloom.network import Network
from layerloom.operators.batchwise import reduce_rows
from layerloom.training.dataset import TrainingSet
from layerloom.training.optimizers import (
    DEFAULT_ITERATIONS,
    DEFAULT_TOLERANCE,
    FitResult,
    lbfgs,
)


class ErrorSummary(NamedTuple):
    """The row count and each network's mean per-row error (``None`` if there are no rows)."""

    rows: int
    means: list[float | None]


def generate_seed() -> int:
    return secrets.randbits(31)


def train(
    examples: DataFrame,
    hidden: Sequence[int] = (),
    *,
    start: Network | Sequence[float] | None = None,
    seed: int | None = None,
    max_iterations: int = DEFAULT_ITERATIONS,
    tolerance: float = DEFAULT_TOLERANCE,
    inputs: VectorColumn = FEATURES,
    targets: VectorColumn = TARGET,
) -> FitResult:
    """Validate all examples, then train a network to minimise half the mean per-row error.

    Input and output widths are inferred from the data; ``hidden`` sets the hidden layer widths. ``start`` may be

    * ``None``, to initialise random weights from ``seed``, which is generated if omitted and saved in the result;
    * a flat weight vector, whose length must match that topology;
    * a network to warm-start from, which keeps its own topology. No optimiser history carries over, so two
      fits of 25 iterations differ from one of 50.
    """
    with TrainingSet(examples, inputs, targets) as dataset:
        if start is None:
            seed = generate_seed() if seed is None else seed
            start = Network.random(dataset.topology(hidden), seed)
            return dataset.fit(lbfgs(start, max_iterations, tolerance))._replace(
                seed=seed
            )
        if not isinstance(start, Network):
            start = Network(dataset.topology(hidden), start)
        return dataset.fit(lbfgs(start, max_iterations, tolerance))


def evaluate_networks(
    examples: DataFrame, networks: Sequence[Network], inputs: VectorColumn = FEATURES
) -> ErrorSummary:
    """Evaluate networks with the same input and output widths in one uncached pass."""

    def compute_errors(input_matrix, target_matrix, *networks):
        return [
            np.array(
                [
                    2 * network.total_loss(input_matrix, target_matrix)
                    for network in networks
                ]
            )
        ]

    totals = sorted(
        reduce_rows(
            examples, networks, [inputs, TARGET], compute_errors, {"error": "sum"}
        ).collect()
    )
    if not totals:
        return ErrorSummary(0, [None] * len(networks))
    return ErrorSummary(totals[0].n, [row.error / row.n for row in totals])
