"""Helpers that apply networks to DataFrames in batches, producing per-row results or aggregates over all rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from layerloom.batches import VectorColumn, select_vectors
from layerloom.network import Network
from layerloom.session import broadcast_networks

# BLAS rounding varies with matrix height. A fixed tile height that is a multiple of all its register
# widths keeps each row's result bitwise identical regardless of the other rows in the batch.
_TILE_ROWS = 192

_REDUCERS = {
    "sum": (np.add, F.sum),
    "min": (np.minimum, F.min),
    "max": (np.maximum, F.max),
}


def map_rows(
    df: DataFrame,
    networks: Sequence[Network],
    columns: Sequence[VectorColumn],
    compute: Callable[..., pa.Array],
    result_type: str,
) -> Column:
    """Return a column of ``compute(inputs[, targets], *networks)`` for each row; null where any vector is null.

    This uses a scalar Arrow UDF, so it supports predicate pushdown, column pruning and streaming.
    The query fails if a vector's width does not match the networks.
    """
    networks_bc = broadcast_networks(df.sparkSession, networks)

    def compute_batch(*vectors: pa.Array) -> pa.Array:
        null_mask = np.logical_or.reduce(
            [vector.is_null().to_numpy(zero_copy_only=False) for vector in vectors]
        )
        if null_mask.any():
            vectors = [vector.filter(~null_mask) for vector in vectors]
        matrices = _to_matrices(networks_bc.value[0], columns, vectors)
        starts = range(0, max(len(matrices[0]), 1), _TILE_ROWS)
        results = pa.concat_arrays(
            [
                compute(
                    *(_get_padded_tile(m, start) for m in matrices), *networks_bc.value
                )
                for start in starts
            ]
        )
        if null_mask.any():
            return results.take(pa.array(np.cumsum(~null_mask) - 1, mask=null_mask))
        return results[: len(null_mask)]

    return arrow_udf(compute_batch, result_type)(*(column.of(df) for column in columns))


def reduce_rows(
    df: DataFrame,
    networks: Sequence[Network],
    columns: Sequence[VectorColumn],
    compute: Callable[..., Sequence[np.ndarray]],
    reducers: Mapping[str, str],
) -> DataFrame:
    """Aggregate a DataFrame into a fixed set of cells, such as one per parameter or per node.

    For each batch, ``compute(inputs[, targets], *networks)`` returns one vector of cells per entry of
    ``reducers``, which maps a column name to "sum", "min" or "max". Each task pre-aggregates its batches before
    the shuffle. The result has ``cell``, the row count ``n`` and those columns, and is empty for empty input.
    """
    networks_bc = broadcast_networks(df.sparkSession, networks)
    merge_fns = [_REDUCERS[reducer][0] for reducer in reducers.values()]

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_count, totals = 0, []
        for batch in batches:
            vectors = [batch[column.name] for column in columns]
            batch_totals = compute(
                *_to_matrices(networks_bc.value[0], columns, vectors),
                *networks_bc.value,
            )
            totals = (
                [merge(*pair) for merge, *pair in zip(merge_fns, totals, batch_totals)]
                if row_count
                else batch_totals
            )
            row_count += batch.num_rows
        if row_count:
            cells = np.arange(len(totals[0]))
            values = {
                name: np.asarray(total, np.float64)
                for name, total in zip(reducers, totals)
            }
            yield pa.record_batch(
                {"cell": cells, "n": np.full_like(cells, row_count), **values}
            )

    schema = ", ".join(
        ["cell bigint", "n bigint", *(f"{name} double" for name in reducers)]
    )
    partials = df.select(*select_vectors(df, *columns)).mapInArrow(
        aggregate_partition, schema
    )
    return partials.groupBy("cell").agg(
        F.sum("n").alias("n"),
        *(
            _REDUCERS[reducer][1](name).alias(name)
            for name, reducer in reducers.items()
        ),
    )


def _to_matrices(
    network: Network, columns: Sequence[VectorColumn], vectors: Sequence[pa.Array]
) -> list[np.ndarray]:
    widths = network.topology[0], network.topology[-1]
    return [
        column.matrix(vector, width)
        for column, vector, width in zip(columns, vectors, widths)
    ]


def _get_padded_tile(matrix: np.ndarray, start: int) -> np.ndarray:
    rows = matrix[start : start + _TILE_ROWS]
    return (
        rows
        if len(rows) == _TILE_ROWS
        else np.pad(rows, [(0, _TILE_ROWS - len(rows)), (0, 0)])
    )
