"""Network parameters, and the forward and backward passes that a task runs on one batch of rows.

A topology lists the layer widths from input to output, excluding bias nodes. In the flat layout each
layer is a row-major ``(input width + 1) x width`` block whose last row holds the biases. Every layer,
including the last, uses a sigmoid activation. Matrices passed to the methods hold one example per row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from itertools import pairwise

import numpy as np

# Weights and biases are initialized uniformly within +-INIT_WEIGHT_SCALE / (fan-in + 1).
INIT_WEIGHT_SCALE = 2.4


def count_parameters(topology: Sequence[int]) -> int:
    return sum((fan_in + 1) * width for fan_in, width in pairwise(topology))


def sigmoid_inplace(logits: np.ndarray) -> np.ndarray:
    """Apply the sigmoid in place. Extreme values saturate to exactly 0 or 1."""
    with np.errstate(over="ignore"):
        np.exp(np.negative(logits, out=logits), out=logits)
    logits += 1.0
    return np.reciprocal(logits, out=logits)


def row_errors(outputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return each row's squared error, summed over the outputs."""
    residuals = outputs - targets
    return np.einsum("...j,...j", residuals, residuals)


class Network:
    """A feedforward network, defined by a topology and weights in the flat layout. Layers are numbered from 1.

    A matrix of weights represents a stack of networks, one per row. In that case every input and
    output matrix has a leading axis that indexes the networks.
    """

    def __init__(self, topology: Sequence[int], weights: Sequence[float] | np.ndarray):
        if len(topology) < 2 or any(width is None or width < 1 for width in topology):
            raise ValueError(
                f"a topology needs two or more positive widths, got {list(topology)}"
            )
        self.topology = tuple(int(width) for width in topology)
        self.weights = np.asarray(weights, dtype=np.float64)
        expected = count_parameters(self.topology)
        if self.weights.shape[-1:] != (expected,):
            raise ValueError(
                f"topology {list(self.topology)} needs {expected} weights, got {self.weights.size}"
            )

    def __repr__(self) -> str:
        return f"Network({list(self.topology)}, {self.weights.size} weights)"

    @classmethod
    def random(cls, topology: Sequence[int], seed: int) -> Network:
        """Create a network with random initial weights that match ``operators.weights.random_weights``."""
        digests = b"".join(
            hashlib.md5(f"{seed}:{pos}".encode(), usedforsecurity=False).digest()[:4]
            for pos in range(count_parameters(topology))
        )
        uniform_samples = np.frombuffer(digests, dtype=">u4") / 2.0**32
        network = cls(
            topology, 2 * INIT_WEIGHT_SCALE * uniform_samples - INIT_WEIGHT_SCALE
        )
        for block in network.blocks():
            block /= len(block)
        return network

    @property
    def depth(self) -> int:
        """The index of the output layer."""
        return len(self.topology) - 1

    def blocks(self) -> list[np.ndarray]:
        """Return a view of each layer's parameters: one row per input node, followed by the bias row."""
        blocks, start = [], 0
        for fan_in, width in pairwise(self.topology):
            end = start + (fan_in + 1) * width
            blocks.append(
                self.weights[..., start:end].reshape(
                    *self.weights.shape[:-1], fan_in + 1, width
                )
            )
            start = end
        return blocks

    def layer(self, layer: int) -> Network:
        """Return one layer as a standalone network."""
        weights = self.up_to(layer).weights[
            ..., count_parameters(self.topology[:layer]) :
        ]
        return Network(self.topology[layer - 1 : layer + 1], weights)

    def up_to(self, layer: int) -> Network:
        """Return this network truncated after ``layer``."""
        if not 1 <= layer <= self.depth:
            raise ValueError(
                f"layer {layer} is out of range: {self} has weights in layers 1 to {self.depth}"
            )
        topology = self.topology[: layer + 1]
        return Network(topology, self.weights[..., : count_parameters(topology)])

    def followed_by(self, head: Network) -> Network:
        """Return a combined network that feeds this network's outputs into ``head``."""
        if head.topology[0] != self.topology[-1]:
            raise ValueError(f"{head} cannot take the outputs of {self}")
        return Network(
            self.topology + head.topology[1:], np.hstack([self.weights, head.weights])
        )

    def with_weights(self, weights: np.ndarray) -> Network:
        return Network(self.topology, weights)

    def first_sums(self, inputs: np.ndarray) -> np.ndarray:
        """Return the pre-activations (weighted sums) of layer 1."""
        return _weighted_sums(self.blocks()[0], inputs)

    def activations(self, inputs: np.ndarray) -> list[np.ndarray]:
        """Run the forward pass and return every layer's activations, starting with the inputs."""
        layers = [inputs]
        for block in self.blocks():
            layers.append(sigmoid_inplace(_weighted_sums(block, layers[-1])))
        return layers

    def outputs(self, inputs: np.ndarray) -> np.ndarray:
        return self.activations(inputs)[-1]

    def deltas(
        self, activations: list[np.ndarray], output_grads: np.ndarray
    ) -> list[np.ndarray]:
        """Backpropagate output gradients to get the gradients with respect to the pre-activations of layers 1, 2, ...

        For the per-row loss, ``output_grads`` is outputs minus targets.
        """
        blocks = self.blocks()
        deltas = []
        grads = output_grads
        for layer in range(self.depth, 0, -1):
            delta = 1.0 - activations[layer]
            delta *= activations[layer]
            delta *= grads
            deltas.append(delta)
            if layer > 1:
                grads = delta @ blocks[layer - 1][..., :-1, :].mT
        return deltas[::-1]

    def total_loss(self, inputs: np.ndarray, targets: np.ndarray) -> float:
        """Return half the squared error, summed over the rows."""
        return row_errors(self.outputs(inputs), targets).sum(axis=-1) / 2

    def total_loss_and_gradient(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        padding_mask: np.ndarray | None = None,
    ) -> tuple[float, np.ndarray]:
        """Return the total loss and its gradient in the flat layout, excluding rows marked in ``padding_mask``."""
        activations = self.activations(inputs)
        residuals = activations[-1] - targets
        if padding_mask is not None:
            residuals[padding_mask] = 0
        gradient = summed_gradient(activations, self.deltas(activations, residuals))
        return np.einsum("...ij,...ij", residuals, residuals) / 2, gradient


def summed_gradient(
    activations: list[np.ndarray], deltas: list[np.ndarray]
) -> np.ndarray:
    """Return the sum of the per-row gradients in the flat layout."""
    grads = []
    for layer_input, delta in zip(activations, deltas):
        grads += [
            (delta.mT @ layer_input).mT.reshape(*delta.shape[:-2], -1),
            np.einsum("...ij->...j", delta),
        ]
    return np.hstack(grads)


def _weighted_sums(block: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    sums = inputs @ block[..., :-1, :]
    sums += block[..., -1:, :]
    return sums
