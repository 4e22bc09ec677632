"""Validate examples and pack them into blocks, the format in which they are cached for training.

A block is one table row that holds a few hundred to a few thousand examples from one group as two
compressed matrices. Spark transfers it to Python as raw bytes, with no per-value serialisation.
For an autoencoder the targets equal the inputs, so they are stored as null.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql.pandas.types import from_arrow_schema

from layerloom.batches import VectorColumn, lengths, spool_batches, to_matrix
from layerloom.training.optimizers import input_sums

_BLOCK_VALUES = 2**18
_BLOCK_SCHEMA = pa.schema(
    {
        "group": pa.int64(),
        "rows": pa.int32(),
        "input_width": pa.int32(),
        "output_width": pa.int32(),
        "fault": pa.string(),
        "inputs": pa.binary(),
        "targets": pa.binary(),
        "input_sums": pa.binary(),
        "part": pa.int32(),
        "part_rows": pa.int64(),
    }
)
BLOCK_SPARK_SCHEMA = from_arrow_schema(_BLOCK_SCHEMA)


class InvalidExamplesError(ValueError):
    """Raised when there are no training examples or some fail validation."""


def pack_blocks(
    inputs: VectorColumn, targets: VectorColumn, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack a partition into blocks, each tagged with the partition id and cumulative row count.

    An invalid batch yields a single row with the validation error in ``fault``.
    """

    def generate_block_batches() -> Iterator[pa.RecordBatch]:
        partition_info = {"part": TaskContext.get().partitionId(), "part_rows": 0}
        for batch in batches:
            partition_info["part_rows"] += batch.num_rows
            try:
                blocks = [
                    block | partition_info
                    for block in _split_into_blocks(batch, inputs, targets)
                ]
            except InvalidExamplesError as error:
                blocks = [{"fault": str(error)}]
            yield pa.RecordBatch.from_pylist(blocks, _BLOCK_SCHEMA)

    return spool_batches(generate_block_batches(), _BLOCK_SCHEMA)


def decode_matrix(
    encoded: pa.BinaryScalar, num_rows: int, width: int, divisor: float
) -> np.ndarray:
    """Decode a block's ``inputs`` or ``targets`` into a float64 matrix, divided by ``divisor``."""
    return np.divide(
        decode_raw_matrix(encoded, num_rows, width), divisor, dtype=np.float64
    )


def decode_raw_matrix(
    encoded: pa.BinaryScalar, num_rows: int, width: int
) -> np.ndarray:
    """Decode a block's ``inputs`` or ``targets`` into an unscaled matrix of the cached dtype."""
    buffer = encoded.as_buffer()
    dtype = np.dtype(chr(buffer[0]))
    values = np.frombuffer(
        pa.decompress(buffer[1:], num_rows * width * dtype.itemsize, "lz4"), dtype
    )
    return values.reshape(num_rows, width)


def _split_into_blocks(
    batch: pa.RecordBatch, inputs: VectorColumn, targets: VectorColumn
) -> Iterator[dict]:
    input_matrix = _to_validated_matrix(batch[inputs.name])
    target_matrix = (
        input_matrix if targets == inputs else _to_validated_matrix(batch[targets.name])
    )
    if target_matrix.min() < 0 or target_matrix.max() > targets.divisor:
        raise InvalidExamplesError("targets outside [0, 1]")
    if batch["group"].null_count:
        raise InvalidExamplesError("no group")
    groups = batch["group"].to_numpy()
    max_block_rows = math.ceil(
        _BLOCK_VALUES / (input_matrix.shape[1] + target_matrix.shape[1])
    )
    for group_indices in np.split(
        np.arange(len(groups)), np.flatnonzero(groups[1:] != groups[:-1]) + 1
    ):
        for row_indices in np.array_split(
            group_indices, math.ceil(len(group_indices) / max_block_rows)
        ):
            block_inputs = input_matrix[row_indices]
            yield {
                "group": groups[row_indices[0]],
                "rows": len(row_indices),
                "input_width": input_matrix.shape[1],
                "output_width": target_matrix.shape[1],
                "inputs": _encode_matrix(block_inputs),
                "targets": (
                    None
                    if target_matrix is input_matrix
                    else _encode_matrix(target_matrix[row_indices])
                ),
                "input_sums": input_sums(block_inputs / inputs.divisor).tobytes(),
            }


def _to_validated_matrix(vectors: pa.Array) -> np.ndarray:
    widths = lengths(vectors)
    if widths.min() == 0:
        raise InvalidExamplesError("a missing or empty vector")
    if widths.min() != widths.max():
        raise InvalidExamplesError("unequal widths")
    matrix = to_matrix(vectors, widths[0])
    if not np.isfinite(matrix).all():
        raise InvalidExamplesError("values that are not finite")
    return matrix


def _encode_matrix(matrix: np.ndarray) -> bytes:
    """Downcast to the narrowest lossless dtype and return its type code followed by the LZ4-compressed values."""
    with np.errstate(invalid="ignore", over="ignore"):
        candidates = (
            matrix.astype(dtype)
            for dtype in (np.uint8, np.int16, np.float32, np.float64)
        )
        downcast = next(
            candidate for candidate in candidates if np.array_equal(candidate, matrix)
        )
    return downcast.dtype.char.encode() + pa.compress(
        downcast.tobytes(), "lz4", asbytes=True
    )
