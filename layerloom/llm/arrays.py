"""Arrow and NumPy helpers used inside Spark tasks.

Token ids are *packed*: one binary value per text, holding little-endian unsigned 32-bit integers.
Spark transfers a binary value with a single copy, whereas it converts an array element by element.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

TOKEN_ID = np.dtype("<u4")

_GATHERED_BYTES = 128 * 2**20

_Batch = TypeVar("_Batch", pa.Array, pa.RecordBatch)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def bytes_and_bounds(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and the offsets of its values in that view."""
    is_large_type = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offset_buffer,
        np.int64 if is_large_type else np.int32,
        values.offset + len(values) + 1,
    )[values.offset :]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``data`` at the given byte offsets."""
    offset_buffer = pa.array(offsets).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buffer, pa.py_buffer(data)]
    )


def take_and_concat(
    table: pa.Array, indices: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Look up ``indices`` in a binary array and concatenate each segment delimited by ``offsets`` into one value."""
    data, entry_offsets = bytes_and_bounds(table.take(indices))
    return split_at_offsets(data, entry_offsets[offsets])


def buffer_batches(batches: Iterable[_Batch]) -> Iterator[_Batch]:
    """Buffer batches until 128 MiB have accumulated or the input is exhausted, then yield them unchanged.

    A task that writes a lot of output while a lot of input is pending fills its socket in both directions and
    can deadlock. Such a task should buffer its input or its output, whichever is smaller.
    """
    buffer, buffered_bytes = deque(), 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _GATHERED_BYTES:
            buffered_bytes = 0
            while buffer:
                yield buffer.popleft()
    yield from buffer


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows in order, ending each block with the row at which ``column`` reaches ``block_bytes``."""
    pending, remaining_bytes = [], block_bytes
    for batch in batches:
        while batch.num_rows:
            # Add a per-row overhead so that blocks of empty values are bounded too.
            cumulative_bytes = np.cumsum(pc.binary_length(batch[column]).to_numpy() + 8)
            num_rows = min(
                int(np.searchsorted(cumulative_bytes, remaining_bytes)) + 1,
                batch.num_rows,
            )
            pending.append(batch[:num_rows])
            batch = batch[num_rows:]
            remaining_bytes = remaining_bytes - cumulative_bytes[num_rows - 1]
            if remaining_bytes <= 0:
                block = pa.concat_batches(pending)
                pending = []
                remaining_bytes = block_bytes
                yield block
    if pending:
        block, pending = pa.concat_batches(pending), []
        yield block


def compress_numbers(numbers: np.ndarray) -> bytes:
    """Compress unsigned 32-bit integers with varint encoding and Zstandard. Smaller values take fewer bytes.

    Each value is split into 7-bit groups with a continuation bit. Groups at the same position are stored
    together in a byte plane, since they tend to be similar.
    """
    numbers, planes = numbers.astype(np.uint32, copy=False), [
        len(numbers).to_bytes(4, "little")
    ]
    while len(numbers):
        has_more = numbers > 127
        planes.append(
            (numbers.astype(np.uint8) | has_more.view(np.uint8) << 7).tobytes()
        )
        numbers = numbers[has_more] >> 7
    return zstandard.compress(b"".join(planes))


def decompress_numbers(data: bytes) -> np.ndarray:
    raw = np.frombuffer(zstandard.decompress(data), np.uint8)
    return _decode_varint_planes(raw[4:], int.from_bytes(raw[:4].tobytes(), "little"))


def _decode_varint_planes(planes: np.ndarray, count: int) -> np.ndarray:
    numbers = (planes[:count] & 127).astype(np.uint32)
    continued_indices = np.flatnonzero(planes[:count] > 127)
    if len(continued_indices):
        numbers[continued_indices] |= (
            _decode_varint_planes(planes[count:], len(continued_indices)) << 7
        )
    return numbers
