"""Model selection across topologies, seeds, tolerances and training snapshots.

All candidates in a sweep train in lockstep on one cached copy of the examples, so a sweep takes
about as many Spark passes as a single fit.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import count
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame

from layerloom.network import Network
from layerloom.training.dataset import EvaluationRequest, TrainingSet
from layerloom.training.fitting import evaluate_networks
from layerloom.training.optimizers import (
    DEFAULT_ITERATIONS,
    DEFAULT_TOLERANCE,
    FitResult,
    LossEvaluation,
    lbfgs,
)


class Trial(NamedTuple):
    """A fit result and its mean per-row error on the holdout set (``None`` if that set is empty)."""

    fit: FitResult
    test_rows: int
    test_error: float | None

    def report(self) -> dict[str, Any]:
        return {
            **self.fit.report(),
            "test_rows": self.test_rows,
            "test_error": self.test_error,
        }


def best_trial(trials: Iterable[Trial]) -> Trial:
    """Return the trial with the lowest holdout error, taking the first on ties or if the holdout set is empty."""
    return min(trials, key=lambda trial: trial.test_error or 0.0)


def sweep_topologies(
    examples: DataFrame,
    holdout_df: DataFrame,
    candidates: Sequence[Sequence[int]],
    seed: int,
    max_iterations: int = DEFAULT_ITERATIONS,
    tolerance: float = DEFAULT_TOLERANCE,
) -> list[Trial]:
    """Train and evaluate one network for each candidate list of hidden layer sizes."""
    with TrainingSet(examples) as dataset:
        initial_networks = [
            Network.random(dataset.topology(hidden_sizes), seed)
            for hidden_sizes in candidates
        ]
        fits = dataset.fit_together(
            [lbfgs(network, max_iterations, tolerance) for network in initial_networks]
        )
    return _evaluate_fits(fits, holdout_df)


def sweep_seeds(
    examples: DataFrame,
    hidden_sizes: Sequence[int],
    seeds: Sequence[int],
    max_iterations: int = DEFAULT_ITERATIONS,
    tolerance: float = DEFAULT_TOLERANCE,
) -> list[FitResult]:
    """Train one network per seed to guard against poor local minima."""
    with TrainingSet(examples) as dataset:
        initial_networks = [
            Network.random(dataset.topology(hidden_sizes), seed) for seed in seeds
        ]
        return dataset.fit_together(
            [lbfgs(network, max_iterations, tolerance) for network in initial_networks]
        )


def sweep_tolerances(
    examples: DataFrame,
    hidden_sizes: Sequence[int],
    tolerances: Sequence[float],
    seed: int,
    max_iterations: int = DEFAULT_ITERATIONS,
) -> list[FitResult]:
    """Train once per tolerance from the same initial weights. Tighter tolerances extend the same trajectory."""
    with TrainingSet(examples) as dataset:
        initial_network = Network.random(dataset.topology(hidden_sizes), seed)
        return dataset.fit_together(
            [
                lbfgs(initial_network, max_iterations, tolerance)
                for tolerance in tolerances
            ]
        )


def try_folds(
    examples: DataFrame,
    fold_col: Column,
    hidden_sizes: Sequence[int],
    seed: int,
    max_iterations: int = DEFAULT_ITERATIONS,
    tolerance: float = DEFAULT_TOLERANCE,
) -> dict[int, Trial]:
    """Cross-validate and return one trial per held-out fold, or no trials if fewer than two folds have rows."""
    with TrainingSet(examples, group=fold_col) as dataset:
        folds = list(dataset.group_rows)
        if len(folds) < 2:
            return {}
        initial_network = Network.random(dataset.topology(hidden_sizes), seed)
        searches = [lbfgs(initial_network, max_iterations, tolerance) for _ in folds]
        fits = dataset.fit_together(searches, [set(folds) - {fold} for fold in folds])
        losses = dataset.losses(
            [EvaluationRequest(fit.network, [fold]) for fold, fit in zip(folds, fits)]
        )
        return {
            fold: Trial(fit, dataset.group_rows[fold], 2 * loss)
            for fold, fit, loss in zip(folds, fits, losses)
        }


def validation_curve(
    examples: DataFrame,
    holdout_df: DataFrame,
    initial_network: Network,
    every: int,
    max_iterations: int = DEFAULT_ITERATIONS,
    tolerance: float = DEFAULT_TOLERANCE,
) -> dict[int, Trial]:
    """Evaluate snapshots of one fit at iteration 0, ``every``, and so on. If it stops early, repeat the final state."""
    snapshots, iteration_counter = {}, count()

    def record_snapshot(evaluation: LossEvaluation) -> None:
        if (iteration := next(iteration_counter)) % every == 0:
            snapshots[iteration] = evaluation.network

    with TrainingSet(examples) as dataset:
        fit = dataset.fit(
            lbfgs(initial_network, max_iterations, tolerance, observe=record_snapshot)
        )
    eval_steps = range(0, max_iterations + 1, every)
    states = [
        fit._replace(
            network=snapshots.get(step, fit.network), losses=fit.losses[: step + 1]
        )
        for step in eval_steps
    ]
    return dict(zip(eval_steps, _evaluate_fits(states, holdout_df)))


def _evaluate_fits(fits: Sequence[FitResult], holdout_df: DataFrame) -> list[Trial]:
    row_count, errors = evaluate_networks(holdout_df, [fit.network for fit in fits])
    return [Trial(fit, row_count, error) for fit, error in zip(fits, errors)]
