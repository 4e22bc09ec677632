"""A directory-based store of grammar-compressed token ids, sorted by ascending document id.

``shards`` is a Parquet table with one row per run of complete documents, holding their ids, token counts and
the Re-Pair grammar (see ``grammar``) of their tokens. Each write task produces one partition of consecutive
shards and knows only their offsets within it. ``parts`` records each partition's global start offset. It is
written last, so a store without it is incomplete.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    greatest,
    least,
    lit,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from layerloom.llm import arrays, frames
from layerloom.llm.arrays import TOKEN_ID
from layerloom.llm.grammar import Grammar
from layerloom.llm.word_encoder import Encoder
from layerloom.sources.folders import require_paths_absent
from layerloom.sources.tables import report_table

SHARD_BYTES = 4 * 2**20

_SHARD_SCHEMA = (
    "part int, part_offset long, n_tokens long, doc_lengths array<long>, grammar binary"
)
_PARTITION_SCHEMA = "part int, part_start long"


def write_tokens(
    docs: DataFrame,
    path: str,
    *,
    encoder: Encoder | None = None,
    end_id: int | None = None,
    id_col: str = "doc_id",
    content_col: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Write a new token store. ``content_col`` holds text if ``encoder`` is given, and packed token ids otherwise.

    ``end_id`` is appended to every document. Null content is treated as empty. A shard closes after the document
    that brings its content size to ``shard_bytes``, so documents are never split. Null ids sort last; rows with
    duplicate ids are all written, ordered by content hash. Other columns are ignored, and empty input
    produces an empty store. Fails if ``path`` already exists.
    """
    spark = docs.sparkSession
    require_paths_absent(spark, path)
    content = (
        frames.sanitize_text(content_col)
        if encoder
        else coalesce(content_col, lit(b""))
    )
    doc_contents = frames.prepare_for_udfs(docs).select(
        col(id_col).alias("id"), content.alias("content")
    )
    sort_keys = asc_nulls_last("id"), xxhash64("content")

    def compress_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in arrays.rebatch_by_bytes(batches, "content", shard_bytes):
            data, byte_offsets = arrays.bytes_and_bounds(
                encoder(batch["content"]) if encoder else batch["content"]
            )
            token_ids = data.view(TOKEN_ID)
            lengths = np.diff(byte_offsets).astype(np.int64) // TOKEN_ID.itemsize
            if end_id is not None:
                token_ids = np.insert(token_ids, np.cumsum(lengths), end_id)
                lengths = lengths + 1
            yield pa.record_batch(
                {
                    "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                    "part_offset": [offset],
                    "n_tokens": [len(token_ids)],
                    "doc_lengths": [lengths],
                    "grammar": [Grammar.compress(token_ids).to_bytes()],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, batch.num_rows], batch["id"]
                    ),
                }
            )
            offset += len(token_ids)

    schema = StructType.fromDDL(_SHARD_SCHEMA).add(
        "doc_ids", ArrayType(doc_contents.schema["id"].dataType)
    )
    sorted_docs = doc_contents.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    sorted_docs.mapInArrow(
        lambda batches: arrays.buffer_batches(compress_shards(batches)), schema
    ).write.parquet(f"{path}/shards")
    partition_sizes = sorted(
        spark.read.schema(_SHARD_SCHEMA)
        .parquet(f"{path}/shards")
        .groupBy("part")
        .sum("n_tokens")
        .collect()
    )
    starts = accumulate((size for _, size in partition_sizes), initial=0)
    partitions = (
        {"part": partition_id, "part_start": start}
        for (partition_id, _), start in zip(partition_sizes, starts)
    )
    report_table(spark, partitions, _PARTITION_SCHEMA).coalesce(1).write.parquet(
        f"{path}/parts"
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each stored document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and packed ``ids``."""

    def decompress_shards(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.buffer_batches(batches):
            for shard_start, doc_ids, lengths, grammar in zip(*batch.columns):
                offsets = arrays.lengths_to_offsets(lengths.values.to_numpy())
                token_ids = arrays.split_at_offsets(
                    Grammar.from_bytes(grammar.as_py()).expand(),
                    offsets * TOKEN_ID.itemsize,
                )
                doc_starts = shard_start.as_py() + offsets[:-1]
                yield pa.record_batch(
                    [doc_ids.values, doc_starts, lengths.values, token_ids],
                    schema.names,
                )

    shards = _read_shards(spark, path).select(
        "start", "doc_ids", "doc_lengths", "grammar"
    )
    schema = StructType().add("doc_id", shards.schema["doc_ids"].dataType.elementType)
    schema = schema.add("start", "long").add("n_tokens", "long").add("ids", "binary")
    return shards.mapInArrow(decompress_shards, schema)


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read the tokens in ``[start, stop)`` as one row per overlapping shard, with a ``start`` offset and ``ids`` array.

    Only the grammar symbols that cover the range are expanded.
    """

    def extract_range(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            overlap_start = max(start, shard["start"])
            token_ids = Grammar.from_bytes(shard["grammar"]).extract(
                overlap_start - shard["start"], stop - shard["start"]
            )
            yield pa.record_batch(
                {"start": [overlap_start], "ids": [token_ids.astype(np.int32)]}
            )

    partitions = sorted(
        spark.read.schema(_PARTITION_SCHEMA).parquet(f"{path}/parts").collect()
    )
    first_partition = max(
        (partition_id for partition_id, offset in partitions if offset <= start),
        default=0,
    )
    last_partition = max(
        (partition_id for partition_id, offset in partitions if offset < stop),
        default=-1,
    )
    overlaps = greatest("start", lit(start)) < least(
        col("start") + col("n_tokens"), lit(stop)
    )
    shards = _read_shards(spark, path).filter(
        col("part").between(first_partition, last_partition) & overlaps
    )
    return shards.select("start", "grammar").mapInArrow(
        extract_range, "start long, ids array<int>"
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    # The partition table has one row per write task, so it is small enough to broadcast.
    partitions = broadcast(
        spark.read.schema(_PARTITION_SCHEMA).parquet(f"{path}/parts")
    )
    shards = frames.prepare_for_udfs(spark.read.parquet(f"{path}/shards")).join(
        partitions, "part"
    )
    return shards.withColumn("start", col("part_start") + col("part_offset"))
