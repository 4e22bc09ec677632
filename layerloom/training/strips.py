"""Tiled per-task loss and gradient computation for networks with a wide output layer, such as autoencoders.

A block's outputs, residuals and deltas would each exceed the CPU cache, making every step memory-bound.
Instead, the forward and backward passes run on one strip of output nodes at a time, reusing buffers.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from layerloom.network import Network, sigmoid_inplace

_STRIP_NODES = 96
_MIN_STRIPS = 4


def has_wide_output(network: Network) -> bool:
    """Return whether the network has hidden layers and enough outputs to benefit from tiling."""
    return network.depth > 1 and network.topology[-1] >= _MIN_STRIPS * _STRIP_NODES


class StripAccumulator:
    """Accumulate loss and gradient over blocks, matching ``Network.total_loss_and_gradient`` up to rounding.

    Blocks are passed unscaled. The divisors are applied once to the weights and totals instead of to every value.
    """

    def __init__(
        self, network: Network, divisors: tuple[float, float], with_gradient: bool
    ):
        first_layer, *self._middle, last_layer = network.blocks()
        self._divisors = divisors
        self._with_gradient = with_gradient
        self._first_biases = first_layer[-1]
        self._input_strips = _strip_slices(network.topology[0])
        self._output_strips = _strip_slices(network.topology[-1])
        self._first = [
            _aligned_copy(first_layer[strip] / divisors[0])
            for strip in self._input_strips
        ]
        # Prescale the weights so that exp2 yields the sigmoid's exp(-logits) term.
        self._last = [
            _aligned_copy(last_layer[:, strip] / -math.log(2))
            for strip in self._output_strips
        ]
        self._back = [
            _aligned_copy(last_layer[:-1, strip].T) for strip in self._output_strips
        ]

        self._squares, self._bias_gradient = 0.0, np.zeros_like(self._first_biases)
        self._first_gradient, self._middle_gradient, self._last_gradient = (
            [_aligned_copy(np.zeros_like(part)) for part in parts]
            for parts in (self._first, self._middle, self._last)
        )
        self._room: dict[str | int, np.ndarray] = {}

    def add(self, inputs: np.ndarray, targets: np.ndarray | None) -> None:
        """Accumulate one block. If ``targets`` is ``None``, the inputs are the targets and the divisors must match."""
        input_strips = [
            self._doubles(index, inputs[:, strip])
            for index, strip in enumerate(self._input_strips)
        ]
        pre_activations = np.tile(self._first_biases, (len(inputs), 1))
        for values, weights in zip(input_strips, self._first):
            pre_activations += self._product(values, weights)
        hidden = [_with_bias_column(sigmoid_inplace(pre_activations))]
        for block in self._middle:
            hidden.append(_with_bias_column(sigmoid_inplace(hidden[-1] @ block)))

        hidden_grad = np.zeros_like(hidden[-1][:, :-1])
        for index, strip in enumerate(self._output_strips):
            target_strip = (
                input_strips[index]
                if targets is None
                else self._doubles("targets", targets[:, strip])
            )
            self._add_outputs(index, hidden[-1], target_strip, hidden_grad)
        if self._with_gradient:
            self._carry_back(input_strips, hidden, hidden_grad)

    def totals(self) -> tuple[float, np.ndarray]:
        """Return the total loss and flattened total gradient. The gradient is empty unless ``with_gradient`` is set."""
        input_divisor, target_divisor = self._divisors
        first_grad = np.vstack(self._first_gradient) / input_divisor
        last_grad = np.hstack(self._last_gradient)
        gradient = np.concatenate(
            [first_grad, self._bias_gradient, *self._middle_gradient, last_grad],
            axis=None,
        )
        return self._squares / target_divisor**2 / 2, (
            gradient / target_divisor**3 if self._with_gradient else np.empty(0)
        )

    def _add_outputs(
        self,
        strip_index: int,
        hidden: np.ndarray,
        targets: np.ndarray,
        hidden_grad: np.ndarray,
    ) -> None:
        """Accumulate one output strip on the raw target scale, and add its contribution to ``hidden_grad``."""
        target_divisor = self._divisors[1]
        outputs = np.matmul(
            hidden, self._last[strip_index], out=self._matrix("outputs", *targets.shape)
        )
        with np.errstate(over="ignore"):
            np.exp2(outputs, out=outputs)
        outputs += 1.0
        np.divide(target_divisor, outputs, out=outputs)
        deltas = np.subtract(
            outputs, targets, out=self._matrix("deltas", *targets.shape)
        )
        self._squares += np.vdot(deltas, deltas)
        if self._with_gradient:
            deltas *= outputs
            deltas *= np.subtract(target_divisor, outputs, out=outputs)
            self._last_gradient[strip_index] += self._product(hidden.T, deltas)
            hidden_grad += self._product(deltas, self._back[strip_index])

    def _carry_back(
        self,
        input_strips: list[np.ndarray],
        hidden: list[np.ndarray],
        hidden_grad: np.ndarray,
    ) -> None:
        for layer in reversed(range(len(hidden))):
            activations = hidden[layer][:, :-1]
            deltas = self._doubles(
                "deltas", hidden_grad * activations * (1.0 - activations)
            )
            if layer:
                self._middle_gradient[layer - 1] += hidden[layer - 1].T @ deltas
                hidden_grad = deltas @ self._middle[layer - 1][:-1].T
        self._bias_gradient += deltas.sum(axis=0)
        for values, gradient in zip(
            reversed(input_strips), reversed(self._first_gradient)
        ):
            gradient += self._product(values.T, deltas)

    def _matrix(self, buffer_key: str | int, rows: int, width: int) -> np.ndarray:
        """Return a scratch matrix. Calls with the same key reuse a buffer, so earlier results get overwritten."""
        if len(self._room.get(buffer_key, ())) < rows * width:
            self._room[buffer_key] = _aligned_copy(np.zeros(rows * width))
        return self._room[buffer_key][: rows * width].reshape(rows, width)

    def _doubles(self, buffer_key: str | int, values: np.ndarray) -> np.ndarray:
        matrix = self._matrix(buffer_key, *values.shape)
        matrix[:] = values
        return matrix

    def _product(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.matmul(
            left, right, out=self._matrix("product", len(left), right.shape[1])
        )


def _strip_slices(width: int) -> list[slice]:
    return [
        slice(start, min(start + _STRIP_NODES, width))
        for start in range(0, width, _STRIP_NODES)
    ]


def _with_bias_column(activations: np.ndarray) -> np.ndarray:
    """Append a column of ones to the activations, to multiply with the next layer's bias row."""
    return np.concatenate([activations, np.ones((len(activations), 1))], axis=1)


def _aligned_copy(values: np.ndarray) -> np.ndarray:
    """Return a cache-line-aligned copy. Arrow buffers guarantee this alignment; NumPy's do not."""
    copy = np.frombuffer(pa.allocate_buffer(values.nbytes)).reshape(values.shape)
    copy[:] = values
    return copy
