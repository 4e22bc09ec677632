"""Naive reference implementations of row filtering and network math, sharing no code with the library."""

import math
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq

# A network small enough to verify by hand. Its layers are non-square to catch transposed weight layouts.
TINY_TOPOLOGY = [2, 3, 2]
TINY_WEIGHTS = [(pos - 8) / 10 for pos in range(17)]
TINY_INPUTS = [[0.0, 0.0], [0.0, 1.0], [1.0, 0.0], [1.0, 1.0]]
TINY_TARGETS = [[1.0, 0.0], [0.0, 1.0], [0.0, 1.0], [1.0, 0.0]]


def outputs(topology, weights, inputs):
    activations, offset = np.array(inputs), 0
    for fan_in, width in pairwise(topology):
        matrix = np.array(
            [weights[offset + src * width :][:width] for src in range(fan_in + 1)]
        )
        with np.errstate(over="ignore"):
            activations = 1 / (
                1
                + np.exp(
                    -np.column_stack([activations, np.ones(len(activations))]) @ matrix
                )
            )
        offset += matrix.size
    return activations


def add_predictions(topology, weights, rows, output_col):
    predictions = outputs(topology, weights, [row["features"] for row in rows])
    return [
        {**row, output_col: prediction} for row, prediction in zip(rows, predictions)
    ]


def mean_error(topology, weights, rows):
    predictions = outputs(
        topology, np.asarray(weights), [row["features"] for row in rows]
    )
    return ((predictions - [row["target"] for row in rows]) ** 2).sum(axis=1).mean()


def loss(topology, weights, rows):
    return mean_error(topology, weights, rows) / 2


def gradient(topology, weights, rows):
    """Compute the gradient by complex-step differentiation: exact up to rounding, without backpropagation."""
    return (
        np.array(
            [
                loss(topology, weights + perturbation, rows).imag
                for perturbation in np.eye(len(weights)) * 1e-30j
            ]
        )
        * 1e30
    )


def run_gradient_descent(topology, weights, rows, steps, step_size):
    for _ in range(steps):
        weights = weights - step_size * gradient(topology, weights, rows)
    return weights


def class_probabilities(weights, rows, l2_penalty=0.005):
    """Fit logistic regression (Newton's method) on a digit network's 100 hidden nodes; return class probabilities."""
    inputs = outputs([784, 100], weights, [row["features"] for row in rows])
    inputs = np.column_stack([inputs, np.ones(len(rows))])
    train_indices = [
        i
        for i, row in enumerate(rows)
        if row["folder"] == "train" and row["label"] in range(10)
    ]
    classes, class_indices = np.unique(
        [rows[i]["label"] for i in train_indices], return_inverse=True
    )
    x_train = inputs[train_indices]
    ridge = np.tile([2 * l2_penalty] * 100 + [1e-9], len(classes))
    coefficients = np.zeros((len(classes), 101))
    for _ in range(12):
        exp_logits = np.exp(inputs @ coefficients.T)
        probabilities = exp_logits / exp_logits.sum(axis=1, keepdims=True)
        x_weighted = (probabilities[train_indices, :, None] * x_train[:, None]).reshape(
            len(x_train), -1
        )
        same_class_mask = np.kron(np.eye(len(classes)), np.ones((101, 101)))
        hessian = (
            same_class_mask * np.tile(x_weighted.T @ x_train, len(classes))
            - x_weighted.T @ x_weighted
        ) / len(x_train)
        grad = (
            (probabilities[train_indices] - np.eye(len(classes))[class_indices]).T
            @ x_train
            / len(x_train)
        )
        step = np.linalg.solve(
            hessian + np.diag(ridge), grad.ravel() + ridge * coefficients.ravel()
        )
        coefficients -= step.reshape(coefficients.shape)
    return probabilities @ np.eye(10)[classes]


def mean_baseline_error(train_rows, test_rows):
    """Return the mean per-row error of a baseline that always predicts the mean training target."""
    mean = np.mean([row["target"] for row in train_rows], axis=0)
    return ((mean - [row["target"] for row in test_rows]) ** 2).sum(axis=1).mean()


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def model(data_dir, name):
    (model_row,) = (
        row for row in table(data_dir, "flat_models") if row["model_name"] == name
    )
    return model_row["topology"], np.array(model_row["weights"])


def is_finite_vector(values, width):
    return (
        values is not None
        and len(values) == width
        and all(v is not None and math.isfinite(v) for v in values)
    )


def load_task_examples(data_dir, task, input_width, target_width):
    return [
        row
        for row in table(data_dir, "vector_examples")
        if row["task"] == task
        and is_finite_vector(row["features"], input_width)
        and is_finite_vector(row["target"], target_width)
        if all(0 <= value <= 1 for value in row["target"])
    ]


def pictures(data_dir):
    valid_rows = (
        row
        for row in table(data_dir, "digit_images")
        if is_finite_vector(row["pixels"], 784)
    )
    return [{**row, "features": np.array(row["pixels"]) / 255} for row in valid_rows]


def labelled(rows):
    return [
        {**row, "target": np.eye(10)[row["label"]]}
        for row in rows
        if row["label"] in range(10)
    ]


def split(rows):
    return [
        [row for row in rows if row["folder"] == folder] for folder in ("train", "test")
    ]


def group_rows_by(rows, key):
    groups = {}
    for row in rows:
        if key(row) is not None:
            groups.setdefault(key(row), []).append(row)
    return dict(sorted(groups.items()))
