"""Index arithmetic over ``array<int>`` topology columns; ``layerloom.network`` describes the layout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    concat_ws,
    conv,
    forall,
    get,
    lit,
    md5,
    sequence,
    struct,
    substring,
    transform,
    try_add,
    when,
    zip_with,
)

from layerloom.functions.vectors import to_column, holds
from layerloom.network import INIT_WEIGHT_SCALE, count_parameters


def is_valid_topology(topology: Column | str) -> Column:
    """Check that the topology has at least two layer widths, none null or below 1."""
    return holds(
        (array_size(topology) >= 2) & forall(topology, lambda width: width >= 1)
    )


def parameter_count(topology: Column | str) -> Column:
    """Return the number of weights and biases, or null if the topology is invalid."""
    return when(
        is_valid_topology(topology),
        _layer_offset(to_column(topology), array_size(topology)),
    )


def layer_shapes(topology: Column | str) -> Column:
    """Return one struct per layer of a valid topology: ``layer``, ``input_width``, ``output_width``, ``first_pos``."""
    topology = to_column(topology)
    return transform(
        sequence(lit(1), array_size(topology) - 1),
        lambda layer: struct(
            layer.alias("layer"),
            get(topology, layer - 1).alias("input_width"),
            get(topology, layer).alias("output_width"),
            _layer_offset(topology, layer).alias("first_pos"),
        ),
    )


def is_parameter(
    topology: Column | str, layer: Column, src: Column, dst: Column
) -> Column:
    """Check whether a valid topology has a weight or bias at the given coordinates."""
    within_layer = (
        src.between(0, get(topology, layer - 1))
        & (dst >= 0)
        & (dst < get(topology, layer))
    )
    return holds(when(layer >= 1, within_layer))


def parameter_coordinates(pos: Column | str, topology: Sequence[int]) -> Column:
    """Convert a flat parameter index to a struct of ``layer``, ``src`` and ``dst`` for a fixed topology."""
    layer_cases = []
    for layer, width in enumerate(topology[1:], 1):
        offset = to_column(pos) - count_parameters(topology[:layer])
        coords = struct(lit(layer), offset / width, offset % width).cast(
            "struct<layer: int, src: int, dst: int>"
        )
        layer_cases.append(
            when(to_column(pos) < count_parameters(topology[: layer + 1]), coords)
        )
    return coalesce(*layer_cases)


def initial_weight_bound(input_width: Column | str) -> Column:
    return INIT_WEIGHT_SCALE / (to_column(input_width) + 1.0)


def initial_weight(
    seed: Column | str, pos: Column | str, input_width: Column | str
) -> Column:
    """Draw a weight uniformly within plus or minus ``initial_weight_bound``.

    The value is hashed from the seed and position, so it is stable across retries and repartitioning.
    """
    digest = md5(concat_ws(":", seed, pos))
    uniform = conv(substring(digest, 1, 8), 16, 10).cast("bigint") / 2.0**32
    return (2 * INIT_WEIGHT_SCALE * uniform - INIT_WEIGHT_SCALE) / (
        to_column(input_width) + 1.0
    )


def _layer_offset(topology: Column, layer: Column) -> Column:
    fan_ins = F.slice(topology, 1, layer - 1)
    widths = F.slice(topology, 2, layer - 1)
    sizes = zip_with(
        fan_ins, widths, lambda fan_in, width: (fan_in.cast("bigint") + 1) * width
    )
    return aggregate(
        sizes, lit(0).cast("bigint"), lambda total, size: try_add(total, size)
    )
