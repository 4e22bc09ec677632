"""Pack documents into training sequences using best-fit decreasing (Ding et al., 2024) with conflict constraints.

Documents from the same source or duplicate cluster conflict and cannot share a sequence. Best fit is
sequential, so pieces are hash-partitioned into shards of a few thousand. Each shard is a representative sample
of the corpus, however large any one source or cluster is. Only lengths and keys are shuffled.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from layerloom.llm import frames

PIECES_PER_SHARD = 8192

_SEQUENCES_PER_SHARD = 2**32


class Bin(NamedTuple):
    """An open sequence with bitmaps of its sources and clusters. Sorts by remaining capacity, then creation order."""

    residual: int
    number: int
    sources: int = 0
    clusters: int = 0


def pack_documents(
    docs: DataFrame,
    capacity: int,
    *,
    id_col: str = "doc_id",
    length_col: str = "n_tokens",
    source_col: str | None = "source",
    cluster_col: str | None = "cluster",
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens and return one row per piece.

    The output columns are the id, ``source``, ``cluster``, ``token_start``, ``n_tokens``, ``sequence_id`` and
    ``offset``. A piece starts at ``token_start`` in its document and at ``offset`` in its sequence. Only documents
    longer than ``capacity`` are split, into full pieces and a remainder. Every token is assigned exactly once.
    Sequence ids are unique but not consecutive.

    A null source or cluster, or a column passed as ``None``, never conflicts. A document with a null or
    non-positive length gets one row with zero tokens and a null sequence id and offset. Ties between pieces are
    broken by id (nulls last), and ties between bins by creation order. Duplicate rows are packed separately.
    Other columns are ignored, and empty input produces empty output.
    """
    if capacity < 1 or shard_pieces < 1:
        raise ValueError("capacity and shard_pieces must be positive")
    source, cluster = (
        col(name) if name else lit(None).cast("string")
        for name in (source_col, cluster_col)
    )
    length = greatest(col(length_col).cast("long"), lit(0))
    starts = sequence(
        lit(0).cast("long"),
        greatest(col("length") - 1, lit(0)),
        lit(capacity).cast("long"),
    )
    pieces = (
        docs.select(
            col(id_col).alias("id"),
            source.alias("source"),
            cluster.alias("cluster"),
            length.alias("length"),
        )
        .withColumn("token_start", explode(starts))
        .withColumn(
            "n_tokens", least(col("length") - col("token_start"), lit(capacity))
        )
        .drop("length")
    )
    pieces = frames.materialize(frames.prepare_for_udfs(pieces), "pieces")
    shard_id = pmod(xxhash64(*pieces.columns), lit(1 + pieces.count() // shard_pieces))
    output_schema = pieces.withColumns(
        {"sequence_id": col("n_tokens"), "offset": col("n_tokens")}
    ).schema
    shards = pieces.withColumn("shard", shard_id).groupBy("shard")
    return shards.applyInArrow(
        lambda shard: _pack_shard(shard, capacity), output_schema
    ).withColumnRenamed("id", id_col)


def best_fit(
    pieces: Iterable[tuple[int, int, int]], capacity: int
) -> Iterator[tuple[int, int]]:
    """Yield the assigned bin id and offset for each ``(length, source bit, cluster bit)``, in input order.

    Bins with enough space are scanned by ascending remaining capacity, and the first with no source or
    cluster conflict is used. If there is none, a new bin is opened.
    """
    bins: list[Bin] = []
    bin_ids = count()
    for length, source_bit, cluster_bit in pieces:
        for i in range(bisect_left(bins, (length,)), len(bins)):
            if not (bins[i].sources & source_bit or bins[i].clusters & cluster_bit):
                residual, bin_id, sources, clusters = bins.pop(i)
                break
        else:
            residual, bin_id, sources, clusters = Bin(capacity, next(bin_ids))
        yield bin_id, capacity - residual
        if residual > length:
            insort(
                bins,
                Bin(
                    residual - length,
                    bin_id,
                    sources | source_bit,
                    clusters | cluster_bit,
                ),
            )


def _pack_shard(pieces: pa.Table, capacity: int) -> pa.Table:
    """Pack one shard, prioritizing pieces by the fraction of a bin filled plus the fraction of conflicting pieces.

    If sorted by length alone, the small pieces of a large source would come last and each need its own bin.
    """
    pieces = pieces.sort_by(
        [(name, "ascending") for name in ("id", "token_start", "source", "cluster")]
    )
    lengths = pieces["n_tokens"].to_numpy()
    (source_bits, source_conflicts), (cluster_bits, cluster_conflicts) = (
        _encode_conflicts(pieces["source"]),
        _encode_conflicts(pieces["cluster"]),
    )
    order = np.argsort(
        -lengths / capacity - (source_conflicts + cluster_conflicts) / len(lengths),
        kind="stable",
    )
    order = order[lengths[order] > 0].tolist()
    placements = np.zeros((len(lengths), 2), np.int64)
    for i, placement in zip(
        order,
        best_fit(
            ((int(lengths[i]), source_bits[i], cluster_bits[i]) for i in order),
            capacity,
        ),
    ):
        placements[i] = placement
    sequence_ids = pieces["shard"].to_numpy() * _SEQUENCES_PER_SHARD + placements[:, 0]
    return (
        pieces.drop_columns("shard")
        .append_column("sequence_id", pa.array(sequence_ids, mask=lengths == 0))
        .append_column("offset", pa.array(placements[:, 1], mask=lengths == 0))
    )


def _encode_conflicts(keys: pa.ChunkedArray) -> tuple[list[int], np.ndarray]:
    """Return each piece's key bitmask and the number of other pieces with that key. Unique and null keys get 0."""
    codes = (
        keys.combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy() + 1
    )
    conflict_counts = np.append(0, np.bincount(codes)[1:] - 1)
    bit_by_code = {
        code: 1 << i for i, code in enumerate(np.flatnonzero(conflict_counts).tolist())
    }
    return [bit_by_code.get(code, 0) for code in codes.tolist()], conflict_counts[codes]
