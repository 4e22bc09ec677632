"""Optimizers, implemented as generators to decouple them from data access.

A search yields the network to evaluate and receives its mean loss and gradient, so one Spark pass
can advance many searches at once. Given a stack of networks, a search fits each one independently,
and every loss, count and flag is an array with one entry per network. This vectorization lets a task
train thousands of small sites without a Python loop over them.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Generator, Sequence
from typing import Any, NamedTuple

import numpy as np

from layerloom.network import Network

DEFAULT_ITERATIONS = 50
DEFAULT_TOLERANCE = 1e-4

# Sigmoid networks plateau at constant outputs for several iterations before they start learning,
# so improvement is measured over a window of iterations rather than a single one.
_IMPROVEMENT_WINDOW = 20
_MIN_GRADIENT_NORM = 1e-10
_CORRECTION_PAIRS = 10
_SUFFICIENT_DECREASE = 1e-4
_CURVATURE = 0.9
_MAX_LINE_SEARCH_TRIALS = 20
_TYPICAL_INPUT = 10.0


class LossRequest(NamedTuple):
    """A request to evaluate a network. For a stack, the ``needed`` mask selects the networks to evaluate."""

    network: Network
    needed: np.ndarray | bool = True


class LossEvaluation(NamedTuple):
    """A network's mean loss and gradient over a set of rows, with the row count and mean input."""

    network: Network
    loss: float
    gradient: np.ndarray
    rows: int
    mean_input: np.ndarray

    def stepped(self, step_size: float) -> Network:
        return self.network.with_weights(
            self.network.weights - step_size * self.gradient
        )


class FitResult(NamedTuple):
    """The trained network, its training row count, and the loss at the start and after each iteration.

    ``converged`` is false only if the iteration limit ended the search. ``seed`` is the initialization seed, if any.
    """

    network: Network
    rows: int
    losses: list[float]
    converged: bool
    seed: int | None = None

    @property
    def start_loss(self) -> float:
        return self.losses[0]

    @property
    def loss(self) -> float:
        return self.losses[-1]

    @property
    def iterations(self) -> int:
        return len(self.losses) - 1

    def report(self) -> dict[str, Any]:
        """Return the result keyed by the column names used in reports and saved model versions."""
        return {
            "topology": self.network.topology,
            "weights": self.network.weights,
            "train_rows": self.rows,
            "start_loss": self.start_loss,
            "train_loss": self.loss,
            "iterations": self.iterations,
            "converged": self.converged,
        }


class _Correction(NamedTuple):
    """An L-BFGS correction pair (weight and gradient deltas), used only if its inner product is positive."""

    move: np.ndarray
    change: np.ndarray
    curvature: np.ndarray


Search = Generator[LossRequest, LossEvaluation, FitResult]
Optimizer = Callable[[Network], Search]
Observer = Callable[[LossEvaluation], None]


def input_sums(inputs: np.ndarray) -> np.ndarray:
    """Sum the inputs for ``mean_input``. Outliers are clipped, since the mean is only used for preconditioning."""
    return inputs.clip(-_TYPICAL_INPUT, _TYPICAL_INPUT).sum(axis=-2)


def constant_steps(
    network: Network, steps: int, step_size: float, observe: Observer | None = None
) -> Search:
    """Run gradient descent with a fixed step size and no momentum or early stopping."""
    losses = []
    while True:
        evaluation = yield LossRequest(network)
        losses.append(evaluation.loss)
        if observe:
            observe(evaluation)
        if len(losses) > steps:
            return FitResult(network, evaluation.rows, losses, converged=False)
        network = evaluation.stepped(step_size)


def lbfgs(
    start: Network,
    max_iterations: int = DEFAULT_ITERATIONS,
    tolerance: float = DEFAULT_TOLERANCE,
    observe: Observer | None = None,
) -> Search:
    """Run limited-memory BFGS (Liu and Nocedal, 1989) with a Wolfe line search. The loss never increases.

    Converges when the gradient norm, or the improvement over the last 20 iterations, is at most
    ``tolerance`` times the loss, or when even a restart fails to reduce the loss. The tolerance affects only
    the stopping point, not the trajectory. ``observe`` is called at the start and after each iteration.
    """
    if max_iterations < 0 or tolerance < 0:
        raise ValueError("max_iterations and tolerance must not be negative")
    current = yield LossRequest(start)
    if not np.isfinite(current.loss).all():
        raise ValueError("the loss at the start weights is not finite")
    corrections: deque[_Correction] = deque(maxlen=_CORRECTION_PAIRS)
    losses = []
    converged = np.False_
    restarted = np.True_
    while True:
        losses.append(current.loss)
        if observe:
            observe(current)
        converged = converged | _meets_tolerance(losses, current.gradient, tolerance)
        if converged.all() or len(losses) > max_iterations:
            return FitResult(current.network, current.rows, losses, converged)

        updated = yield from _line_search(
            current, _lbfgs_direction(current, corrections), ~converged
        )
        weight_delta = updated.network.weights - current.network.weights
        grad_delta = updated.gradient - current.gradient
        corrections.append(
            _Correction(
                weight_delta, grad_delta, np.array(_dot(weight_delta, grad_delta))
            )
        )
        stalled = updated.loss == current.loss
        for correction in corrections:
            correction.curvature[stalled] = 0
        current = updated
        converged = converged | (stalled & restarted)
        restarted = stalled


def _meets_tolerance(
    losses: Sequence[float], gradient: np.ndarray, tolerance: float
) -> np.ndarray:
    threshold = tolerance * losses[-1]
    improvement = (
        losses[-1 - _IMPROVEMENT_WINDOW] - losses[-1]
        if len(losses) > _IMPROVEMENT_WINDOW
        else np.inf
    )
    return (_norm(gradient) <= np.maximum(threshold, _MIN_GRADIENT_NORM)) | (
        improvement <= threshold
    )


def _lbfgs_direction(
    evaluation: LossEvaluation, corrections: Sequence[_Correction]
) -> np.ndarray:
    """Run the two-loop recursion. If the latest correction is unusable, scale the intermediate step to unit length."""
    direction = -evaluation.gradient
    alphas = []
    scale = 0.0
    for weight_delta, grad_delta, curvature in reversed(corrections):
        alphas.append(_safe_divide(_dot(weight_delta, direction), curvature))
        direction -= _scale(alphas[-1], grad_delta)
    if corrections:
        _, grad_delta, curvature = corrections[-1]
        scale = _safe_divide(
            curvature,
            _dot(grad_delta, _precondition_by_centring(evaluation, grad_delta)),
        )
    direction = _precondition_by_centring(evaluation, direction)
    direction = _scale(
        np.where(scale > 0, scale, _safe_divide(1.0, _norm(direction))), direction
    )
    for weight_delta, grad_delta, curvature in corrections:
        direction += _scale(
            alphas.pop() - _safe_divide(_dot(grad_delta, direction), curvature),
            weight_delta,
        )
    return direction


def _precondition_by_centring(
    evaluation: LossEvaluation, gradient: np.ndarray
) -> np.ndarray:
    """Return the step for ``gradient`` as if every layer's inputs had zero mean.

    Pixels and sigmoid activations are all positive, which couples a node's weights to its bias and makes
    the loss ill-conditioned (LeCun et al., Efficient BackProp, 1998). Used as the initial inverse Hessian,
    this decouples them without changing the loss, so a fit reaches the same error in far fewer passes.
    """
    step = evaluation.network.with_weights(gradient.copy())
    for layer, block in enumerate(step.blocks()):
        matrix = block[..., :-1, :]
        biases = block[..., -1, :]
        mean = np.full(matrix.shape[-2], 0.5) if layer else evaluation.mean_input
        matrix -= np.einsum("...i,...j->...ij", mean, biases)
        biases -= np.einsum("...i,...ij->...j", mean, matrix)
    return step.weights


def _line_search(
    start: LossEvaluation, direction: np.ndarray, active: np.ndarray
) -> Generator[LossRequest, LossEvaluation, LossEvaluation]:
    """Find a point satisfying the weak Wolfe conditions, falling back to one with a lower loss, then to ``start``.

    Step length is capped at the weight norm (or 1, if larger): longer steps saturate nodes, which then stop learning.
    """
    weights = start.network.weights
    slope = _dot(start.gradient, direction)
    max_step = _safe_divide(np.maximum(1.0, _norm(weights)), _norm(direction))
    step = np.minimum(1.0, max_step)
    lower_bound = 0.0
    upper_bound = np.inf
    best = start
    active = active & (slope < 0)
    for _ in range(_MAX_LINE_SEARCH_TRIALS):
        if not active.any():
            break
        trial = yield LossRequest(
            start.network.with_weights(weights + _scale(step, direction)), active
        )
        improved = active & (
            trial.loss < start.loss + _SUFFICIENT_DECREASE * step * slope
        )
        needs_longer_step = (step < max_step) & (
            _dot(trial.gradient, direction) < _CURVATURE * slope
        )
        best = _select_evaluation(improved, trial, best)
        active = active & (needs_longer_step | ~improved)

        lower_bound = np.where(improved, step, lower_bound)
        upper_bound = np.where(improved, upper_bound, step)
        quadratic_step = _safe_divide(
            -slope * step * step, 2 * (trial.loss - start.loss - slope * step)
        )
        refined_step = np.where(
            lower_bound > 0,
            (lower_bound + upper_bound) / 2,
            quadratic_step.clip(step / 10, step / 2),
        )
        step = np.where(
            upper_bound == np.inf, np.minimum(4 * step, max_step), refined_step
        )
    return best


def _select_evaluation(
    condition: np.ndarray, if_true: LossEvaluation, if_false: LossEvaluation
) -> LossEvaluation:
    weight_mask = condition[..., None]
    return if_true._replace(
        network=if_true.network.with_weights(
            np.where(weight_mask, if_true.network.weights, if_false.network.weights)
        ),
        loss=np.where(condition, if_true.loss, if_false.loss)[()],
        gradient=np.where(weight_mask, if_true.gradient, if_false.gradient),
    )


def _dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute an inner product without BLAS, whose idle threads busy-wait and take CPU from Spark."""
    return np.einsum("...i,...i", left, right)


def _norm(vector: np.ndarray) -> np.ndarray:
    return np.sqrt(_dot(vector, vector))


def _scale(factor: np.ndarray, vector: np.ndarray) -> np.ndarray:
    return factor[..., None] * vector


def _safe_divide(dividend: np.ndarray | float, divisor: np.ndarray) -> np.ndarray:
    """Return the quotient where the divisor is positive, and 0 elsewhere."""
    return np.divide(dividend, divisor, out=np.zeros_like(divisor), where=divisor > 0)
