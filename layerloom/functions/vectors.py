"""Validation checks, encodings and error metrics for ``array<double>`` columns. Checks never return null."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_insert,
    array_max,
    array_min,
    array_position,
    array_repeat,
    array_size,
    coalesce,
    col,
    concat,
    exp,
    flatten,
    format_string,
    get,
    lit,
    raise_error,
    sort_array,
    transform,
    when,
    zip_with,
)


def to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def holds(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return condition.eqNullSafe(True)


def is_non_empty(vector: Column | str) -> Column:
    """Check that the array is neither null nor empty."""
    return holds(array_size(vector) > 0)


def all_finite(vector: Column | str) -> Column:
    """Check that the array is non-null and has no null, NaN or infinite elements. Empty arrays pass.

    NaN sorts above infinity, and ``array_contains`` returns null if there is no match and the array contains a null.
    Unlike ``forall``, both calls compile to plain loops, which is many times faster on long vectors.
    """
    below_infinity = coalesce(array_max(vector), lit(0.0)) < math.inf
    return holds(below_infinity & ~array_contains(vector, -math.inf))


def is_finite_vector(vector: Column | str, width: int) -> Column:
    """Check that the vector has exactly ``width`` values, all finite."""
    return holds(array_size(vector) == width) & all_finite(vector)


def all_within(vector: Column | str, low: float, high: float) -> Column:
    """Check that the array is non-empty and all its elements are within ``[low, high]``."""
    return holds(
        (array_min(vector) >= low)
        & (array_max(vector) <= high)
        & ~array_contains(vector, math.inf)
    )


def scale_vector(vector: Column | str, divisor: float) -> Column:
    """Divide each value by ``divisor``, without clipping."""
    return transform(vector, lambda value: value / divisor)


def sigmoid(vector: Column | str) -> Column:
    """Apply the logistic function element-wise. Extreme values saturate to exactly 0 or 1."""
    return transform(vector, lambda value: 1 / (1 + exp(-value)))


def one_hot(label: Column | str, num_classes: int) -> Column:
    """One-hot encode a 0-based ``label``. Null labels return null; out-of-range labels raise an error."""
    label = to_column(label)
    error_message = format_string(f"label %d is outside 0 to {num_classes - 1}", label)
    encoded = array_insert(
        array_repeat(lit(0.0), num_classes - 1), label.cast("int") + 1, 1.0
    )
    return when(
        ~label.between(0, num_classes - 1), raise_error(error_message)
    ).otherwise(encoded)


def top_class(scores: Column | str) -> Column:
    """Return the 0-based argmax of the scores, breaking ties by lowest index."""
    return (array_position(scores, array_max(scores)) - 1).cast("int")


def top_margin(scores: Column | str) -> Column:
    """Return the difference between the two highest scores: 0 on ties, null for a single score."""
    return array_max(scores) - get(sort_array(scores, asc=False), 1)


def class_rank(scores: Column | str, label: Column | str) -> Column:
    """Return the 1-based rank of class ``label``, ordering by descending score, then by index."""
    label = to_column(label)
    label_score = get(scores, label)
    return array_size(
        F.filter(
            scores,
            lambda score, i: (score > label_score)
            | ((score == label_score) & (i <= label)),
        )
    )


def indices_at_least(scores: Column | str, threshold: float) -> Column:
    """Return the 0-based indices of scores at or above ``threshold``, in ascending order."""
    return array_compact(
        transform(scores, lambda score, i: when(score >= threshold, i))
    )


def squared_error(prediction: Column | str, target: Column | str) -> Column:
    """Return the sum of squared errors over a row's outputs. Mismatched widths raise an error."""
    squares = zip_with(
        prediction,
        target,
        lambda output, expected: (output - expected) * (output - expected),
    )
    return when(
        array_size(prediction) != array_size(target),
        raise_error("prediction and target differ in width"),
    ).otherwise(aggregate(squares, lit(0.0), lambda total, square: total + square))


def row_loss(prediction: Column | str, target: Column | str) -> Column:
    """Return the per-row training loss: half the squared error."""
    return squared_error(prediction, target) / 2


def is_valid_vec(vec: Column | str) -> Column:
    """Check whether a ``struct<width, indices, vals>`` is a valid vector.

    A dense vector has null ``indices`` and must have ``width`` values. A sparse vector must have one index per
    value, strictly increasing and within ``[0, width)``. Values must be finite in both cases.
    """
    vec = to_column(vec)
    width = vec["width"]
    indices = vec["indices"]
    values = vec["vals"]
    in_range = (array_size(indices) == 0) | (
        (get(indices, 0) >= 0) & (array_max(indices) < width)
    )
    is_increasing = indices == sort_array(array_distinct(indices))
    is_valid_sparse = (
        (array_size(indices) == array_size(values)) & in_range & is_increasing
    )
    has_valid_shape = when(indices.isNull(), array_size(values) == width).otherwise(
        is_valid_sparse
    )
    return holds((width > 0) & has_valid_shape) & all_finite(values)


def dense_values(vec: Column | str) -> Column:
    """Convert a valid vec struct to a dense array of ``width`` values.

    Each stored value is emitted with its preceding run of zeros, so the cost is linear.
    """
    vec = to_column(vec)
    width = vec["width"]
    indices = vec["indices"]
    values = vec["vals"]

    def zeros_between(prev_index: Column, next_index: Column) -> Column:
        return array_repeat(lit(0.0), next_index - coalesce(prev_index + 1, lit(0)))

    runs = transform(
        values,
        lambda value, i: array_append(
            zeros_between(get(indices, i - 1), indices[i]), value
        ),
    )
    densified = concat(flatten(runs), zeros_between(array_max(indices), width))
    return when(indices.isNull(), values).otherwise(densified)
