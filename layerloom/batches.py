"""Convert vector columns between Spark rows, Arrow batches and NumPy matrices."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from tempfile import SpooledTemporaryFile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructType, UserDefinedType

# Greyscale values range from 0 to 255 and are scaled to [0, 1] for network input.
MAX_GREY = 255.0

_LOT_BYTES = 2**20


class VectorColumn(NamedTuple):
    """A vector column and the divisor used to scale its values for the network.

    Supports numeric arrays, dense or sparse ML vectors, valid vec structs (see ``vectors.is_valid_vec``) and
    tab-separated decimals. Vectors are sent to the task in their stored format. Densifying and scaling a whole
    batch there is several times cheaper than doing so row by row, and lets training cache pixels as bytes.
    """

    name: str
    divisor: float = 1.0

    def of(self, df: DataFrame) -> Column:
        """Return the unscaled column in its transfer format: a vec struct, a string or ``array<double>``."""
        data_type = df.schema[self.name].dataType
        if isinstance(data_type, StructType | StringType):
            return col(self.name)
        if isinstance(data_type, UserDefinedType):
            from pyspark.ml.functions import vector_to_array

            return vector_to_array(col(self.name)).alias(self.name)
        return col(self.name).cast("array<double>").alias(self.name)

    def matrix(self, vectors: pa.Array, width: int) -> np.ndarray:
        """Convert a batch of this column to a matrix of scaled values."""
        values = to_matrix(vectors, width)
        return values if self.divisor == 1 else values / self.divisor


FEATURES = VectorColumn("features")
TARGET = VectorColumn("target")
PIXELS = VectorColumn("pixels", MAX_GREY)
VEC = VectorColumn("vec")


def select_vectors(df: DataFrame, *columns: VectorColumn) -> list[Column]:
    """Return the columns deduplicated by name, so an autoencoder's pixels are sent to Python only once."""
    return [
        column.of(df) for column in {column.name: column for column in columns}.values()
    ]


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine batches into tables of about 1 MiB. Larger batches are not split."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _LOT_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def spool_batches(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Buffer all batches before yielding any, spilling to a temporary file above ``_LOT_BYTES``.

    A task that emits a large batch for each input batch fills its JVM socket in both directions, so the
    worker and the JVM block each other. Consuming all input before emitting output keeps one direction free.
    """
    with SpooledTemporaryFile(_LOT_BYTES) as spool:
        with pa.ipc.new_stream(spool, schema) as writer:
            for table in coalesce_batches(batches):
                writer.write_table(table)
        spool.seek(0)
        yield from pa.ipc.open_stream(spool)


def lengths(vectors: pa.Array) -> np.ndarray:
    """Return the length of each vector, or 0 for a null vector."""
    if pa.types.is_struct(vectors.type):
        vector_lengths = pc.struct_field(vectors, "width")
    elif pa.types.is_list(vectors.type):
        vector_lengths = vectors.value_lengths()
    else:
        vector_lengths = pc.add(pc.count_substring(vectors, "\t"), 1)
    return vector_lengths.fill_null(0).to_numpy()


def to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-copy where Arrow allows it. Null elements become NaN."""
    widths = lengths(vectors)
    if (widths != width).any():
        raise ValueError(
            f"expected vectors of {width} values, found one of {widths[widths != width][0]}"
        )
    if pa.types.is_struct(vectors.type):
        return _sparse_to_dense(vectors.field("indices"), vectors.field("vals"), width)
    if not pa.types.is_list(vectors.type):
        vectors = pc.split_pattern(pc.replace_substring(vectors, " ", ""), "\t")
    return (
        vectors.flatten()
        .cast(pa.float64())
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), width)
    )


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    num_rows, width = matrix.shape
    offsets = pa.array(np.arange(num_rows + 1) * width, pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()))


def to_vector_lists(matrices: Sequence[np.ndarray]) -> pa.Array:
    """Return a nested Arrow list array whose element ``i`` contains row ``i`` of each matrix."""
    num_rows = len(matrices[0])
    end_offsets = np.cumsum(np.tile([matrix.shape[1] for matrix in matrices], num_rows))
    vectors = pa.ListArray.from_arrays(
        pa.array(np.append(0, end_offsets), pa.int32()), np.hstack(matrices).ravel()
    )
    return pa.ListArray.from_arrays(
        pa.array(np.arange(num_rows + 1) * len(matrices), pa.int32()), vectors
    )


def to_struct(**fields: pa.Array | np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _sparse_to_dense(indices: pa.Array, values: pa.Array, width: int) -> np.ndarray:
    is_dense = indices.is_null().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(values), width))
    matrix[is_dense] = to_matrix(values.filter(is_dense), width)
    row_idx = np.arange(len(values)).repeat(lengths(indices))
    matrix[row_idx, indices.flatten().to_numpy()] = (
        values.filter(~is_dense).flatten().to_numpy(zero_copy_only=False)
    )
    return matrix
