"""Byte-level BPE tokenization that encodes each distinct word in the corpus once.

1. Texts are split into pre-tokens, called words here. Each block of documents is dictionary-encoded: it
   stores its distinct words and the word index at every position.
2. The words are exploded and hash-partitioned, so all copies of a word go to the same shard. The shard encodes
   it once and emits the result for every block containing it. Even "the" is shuffled only once per block.
3. The encoded words are joined back to their blocks, and the token ids are reassembled by position.

The words for each (block, shard) pair are shuffled as a single compressed row. One row per occurrence would
shuffle several times the size of the corpus. Token ids are packed as described in ``arrays``.
"""

from __future__ import annotations

import base64
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import count, pairwise
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import regex
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    monotonically_increasing_id,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from layerloom.llm import arrays, frames
from layerloom.llm.arrays import TOKEN_ID, compress_numbers, decompress_numbers

# Standard byte-level pre-tokenization pattern: contractions, words, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BLOCK_BYTES = 32 * 2**20
MAX_VOCABULARY = 2**20

_WORD_CACHE_SIZE = 2**20
_BATCH_WORDS = 2**18
# This byte never occurs in valid UTF-8.
_WORD_TERMINATOR = b"\xff"


def load_ranks(path: str) -> dict[bytes, int]:
    """Load a vocabulary from a rank file with one base64-encoded token and its rank per line."""
    fields = Path(path).read_bytes().split()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in zip(fields[::2], fields[1::2])
    }


def encode_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a word by merging adjacent pairs, lowest rank first and leftmost on ties, until no merge applies."""
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    ends = list(range(1, size + 2))
    starts = list(range(-1, size))
    merges = [
        (rank, i, i + 1, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(word[i : i + 2])) is not None
    ]
    heapify(merges)
    while merges:
        _, start, middle, end = heappop(merges)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], starts[end] = end, 0, start
        if start and (rank := get_rank(word[starts[start] : end])) is not None:
            heappush(merges, (rank, starts[start], start, end))
        if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
            heappush(merges, (rank, start, end, ends[end]))
    return [ranks[word[start:end]] for start, end in zip(range(size), ends) if end]


def encode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shards: int | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's id and the packed token ``ids`` for all matches of ``pattern`` in its text.

    There are no special tokens. ``shards`` defaults to the session's shuffle partition count. Each shard
    caches 2^20 words; beyond that, less frequent words are evicted and re-encoded.

    Null and empty texts produce no tokens, and a long text enlarges its block. Null ids and duplicate rows
    are preserved. Other columns are ignored, and empty input produces empty output.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary needs a token for every single byte")
    if regex.compile(pattern).groups:
        raise ValueError("the split pattern must not have capturing groups")
    broadcast_ranks = _broadcast_vocabulary(docs, dict(ranks), len(ranks))
    shards = shards or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(
        col(id_col).alias("id"), frames.sanitize_text(text_col).alias("text")
    )
    id_type = texts.schema["id"].dataType

    def pretokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = arrays.rebatch_by_bytes(batches, "text", block_bytes)
        return arrays.buffer_batches(
            _pretokenize_block(block, pattern, shards) for block in blocks
        )

    block_schema = StructType.fromDDL(
        "word_counts binary, positions binary, word_shards binary, words map<int, binary>"
    )
    blocks = texts.mapInArrow(
        pretokenize, block_schema.add("doc_ids", ArrayType(id_type))
    )
    blocks = frames.materialize(
        blocks.withColumn("block", monotonically_increasing_id()), "word-blocks"
    )
    encoded_words = (
        blocks.select("block", explode("words").alias("shard", "words"))
        .repartitionById(shards, "shard")
        .mapInArrow(
            lambda batches: _encode_shard(batches, broadcast_ranks.value),
            "block long, shard int, sizes binary, ids binary",
        )
    )
    encoded_by_block = encoded_words.groupBy("block").agg(
        collect_list(struct("shard", "sizes", "ids")).alias("answers")
    )
    joined = blocks.drop("words").join(encoded_by_block, "block", "left")
    return joined.mapInArrow(
        _reassemble_documents, StructType().add("id", id_type).add("ids", "binary")
    ).toDF(id_col, "ids")


def decode(
    encoded: DataFrame, ranks: Mapping[bytes, int], ids_col: str = "ids"
) -> DataFrame:
    """Add a ``decoded`` column with the bytes for the packed token ids, or null if the ids are null.

    The vocabulary is small enough to broadcast, so the lookup needs no shuffle. Out-of-vocabulary ids
    decode to U+FFFD.
    """
    unknown_id = max(ranks.values()) + 1
    tokens = {rank: token for token, rank in ranks.items()}
    broadcast_tokens = _broadcast_vocabulary(encoded, tokens, unknown_id)

    @arrow_udf("binary")
    def to_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = pa.array(
            [
                broadcast_tokens.value.get(rank, "�".encode())
                for rank in range(unknown_id + 1)
            ]
        )
        return arrays.buffer_batches(
            arrays.take_and_concat(
                table,
                np.minimum(data.view(TOKEN_ID), unknown_id),
                offsets // TOKEN_ID.itemsize,
            )
            for data, offsets in map(arrays.bytes_and_bounds, batches)
        )

    return encoded.withColumn(
        "decoded", when(col(ids_col).isNotNull(), to_bytes(ids_col))
    )


def _broadcast_vocabulary(df: DataFrame, vocabulary: dict, size: int) -> Broadcast:
    if size > MAX_VOCABULARY:
        raise ValueError(
            f"{size} tokens are too many to broadcast; the limit is {MAX_VOCABULARY}"
        )
    return frames.prepare_for_udfs(df).sparkSession.sparkContext.broadcast(vocabulary)


def _pretokenize_block(
    block: pa.RecordBatch, pattern: str, shards: int
) -> pa.RecordBatch:
    find_words = regex.compile(pattern).findall
    word_to_index = defaultdict(count().__next__)
    word_indices = array("I")
    doc_offsets = [0]
    for text in block["text"]:
        word_indices.extend(map(word_to_index.__getitem__, find_words(text.as_py())))
        doc_offsets.append(len(word_indices))
    # Give frequent words the smallest indices, which have the shortest varint encodings.
    frequency_order = np.argsort(-np.bincount(word_indices), kind="stable")
    positions = np.argsort(frequency_order).astype(np.uint32)[np.asarray(word_indices)]
    words = pa.array(list(word_to_index), pa.binary()).take(frequency_order).to_pylist()
    word_shards = [xxhash.xxh32_intdigest(word) % shards for word in words]
    words_by_shard = defaultdict(list)
    for word, shard in zip(words, word_shards):
        words_by_shard[shard].append(word)
    compressed = [
        (shard, zstandard.compress(_WORD_TERMINATOR.join(shard_words)))
        for shard, shard_words in words_by_shard.items()
    ]
    return pa.record_batch(
        {
            "word_counts": [compress_numbers(np.diff(doc_offsets))],
            "positions": [compress_numbers(positions)],
            "word_shards": [compress_numbers(np.array(word_shards))],
            "words": pa.array([compressed], pa.map_(pa.int32(), pa.binary())),
            "doc_ids": pa.ListArray.from_arrays([0, block.num_rows], block["id"]),
        }
    )


def _encode_shard(
    batches: Iterable[pa.RecordBatch], ranks: Mapping[bytes, int]
) -> Iterator[pa.RecordBatch]:
    @lru_cache(_WORD_CACHE_SIZE)
    def encode_and_pack(word: bytes) -> bytes:
        ids = encode_word(word, ranks)
        return pack(f"<{len(ids)}I", *ids)

    for batch in arrays.buffer_batches(batches):
        sizes, ids = [], []
        for compressed_words in batch["words"].to_pylist():
            encoded_words = list(
                map(
                    encode_and_pack,
                    zstandard.decompress(compressed_words).split(_WORD_TERMINATOR),
                )
            )
            sizes.append(
                compress_numbers(np.fromiter(map(len, encoded_words), np.uint32))
            )
            ids.append(
                compress_numbers(np.frombuffer(b"".join(encoded_words), TOKEN_ID))
            )
        yield pa.record_batch(
            {
                "block": batch["block"],
                "shard": batch["shard"],
                "sizes": sizes,
                "ids": ids,
            }
        )


def _reassemble_documents(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each block's documents with their token ids in small batches, since ids take more space than text."""

    def decompress_and_concat(*blobs: pa.BinaryScalar) -> np.ndarray:
        return np.concatenate(
            [
                np.empty(0, TOKEN_ID),
                *(decompress_numbers(blob.as_py()) for blob in blobs),
            ]
        )

    for block in (
        row
        for batch in arrays.buffer_batches(batches)
        for row in batch.to_struct_array()
    ):
        shard_results = sorted(
            block["answers"].values or [], key=lambda result: result["shard"].as_py()
        )
        ids, sizes = (
            decompress_and_concat(*(result[name] for result in shard_results))
            for name in ("ids", "sizes")
        )
        ids_in_shard_order = arrays.split_at_offsets(
            ids, arrays.lengths_to_offsets(sizes)
        )
        ids_by_word = ids_in_shard_order.take(
            np.argsort(
                np.argsort(decompress_and_concat(block["word_shards"]), kind="stable")
            )
        )
        positions = decompress_and_concat(block["positions"])
        doc_offsets = arrays.lengths_to_offsets(
            decompress_and_concat(block["word_counts"])
        )
        batch_starts = np.flatnonzero(
            np.diff(doc_offsets[:-1] // _BATCH_WORDS, prepend=-1)
        )
        for start, stop in pairwise([*batch_starts, len(doc_offsets) - 1]):
            offsets = doc_offsets[start : stop + 1]
            packed = arrays.take_and_concat(
                ids_by_word, positions[offsets[0] : offsets[-1]], offsets - offsets[0]
            )
            yield pa.record_batch(
                {"id": block["doc_ids"].values[start:stop], "ids": packed}
            )
