"""Near-duplicate document detection with SimHash (Charikar, 2002) and bit-sliced comparison.

Fingerprints are deduplicated first. Two fingerprints can be within the Hamming radius only if some of their
bands match (Manku et al., 2007), so each is assigned to one bucket per combination of bands. Within a bucket,
64 fingerprints are compared at a time. Skewed buckets are split into tiles of bounded size, and each tile
emits a spanning forest instead of all matching pairs. No match is missed.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    xxhash64,
)

from layerloom.llm import frames
from layerloom.llm.arrays import concat_ranges
from layerloom.llm.components import (
    find_roots,
    union_components,
    with_component_min,
    with_root,
)

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
TILE_ROWS = 4096

_FINGERPRINT_BITS = 64
_SEED = 42
_TARGET_BUCKET_ROWS = 256
_PLANES_PER_CHECK = 8
_BYTE_TO_BITS = np.arange(256)[:, None] >> np.arange(8) & 1


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each row's id, hex ``fingerprint``, ``component_id`` and ``kept``, which flags the component's representative.

    Fingerprints match at a Hamming distance of at most ``max_distance``; ``component_id`` is the smallest id in
    the connected component. Null and blank texts have fingerprint zero and are matched normally. Long texts
    are not truncated. Null ids sort last. Duplicate rows get identical results, other columns are ignored,
    and empty input returns an empty DataFrame.
    """
    return with_component_min(
        _assign_components(
            docs, shingle_words, max_distance, id_col, text_col, tile_rows
        ),
        "doc",
    ).select(
        col("doc.id").alias(id_col),
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("first.id").alias("component_id"),
        (col("doc") == col("first")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all columns, per ``find_near_duplicate_groups`` group, even if that row is duplicated."""
    groups = _assign_components(
        docs, shingle_words, max_distance, id_col, text_col, TILE_ROWS
    ).groupBy("root")
    keyed_docs = frames.wrapped(docs, doc=frames.document_key(id_col, text_col))
    representatives = keyed_docs.join(
        groups.agg(F.min("doc").alias("first")), col("doc") == col("first")
    )
    return frames.unwrap_columns(representatives.dropDuplicates(["first"]))


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash of UTF-8 text: the bits set in more than half of its word shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than a shingle forms one shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    byte_bins = hashes.view(np.uint8).reshape(-1, 8) + 256 * np.arange(8)
    bit_counts = (
        np.bincount(byte_bins.ravel(), minlength=8 * 256).reshape(8, 256)
        @ _BYTE_TO_BITS
    )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").tobytes(),
        "little",
        signed=True,
    )


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose into bit planes: bit ``i`` of ``planes[p, b]`` is bit ``p`` of fingerprint ``64 * b + i``."""
    padded = np.pad(
        fingerprints.astype("<i8"), (0, -len(fingerprints) % _FINGERPRINT_BITS)
    )
    bits = np.unpackbits(
        padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(
        "<i8"
    )


def find_within_radius(
    queries: np.ndarray, blocks: np.ndarray, planes: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare ``queries[i]`` with the 64 fingerprints in ``blocks[i]``; return each match's query and fingerprint index.

    The 64 Hamming distances are accumulated in parallel, with one machine word per counter bit. A carry-save
    adder processes two planes at a time. Counters are initialised to overflow as soon as the radius is exceeded,
    and a block is pruned once all of its counters have overflowed.
    """
    n_counter_bits = max(radius.bit_length(), 1)
    initial_count = 2**n_counter_bits - 1 - radius
    counters = np.repeat(
        -(initial_count >> np.arange(n_counter_bits)[:, None] & 1), len(queries), axis=1
    )
    overflow, query_indices = np.zeros_like(queries), np.arange(len(queries))
    for plane in range(0, _FINGERPRINT_BITS, 2):
        first_diff, second_diff = (
            planes[bit, blocks] ^ -(queries >> bit & 1) for bit in (plane, plane + 1)
        )
        partial_sum = first_diff ^ second_diff
        carry = first_diff & second_diff | partial_sum & counters[0]
        counters[0] ^= partial_sum
        for counter_bit in counters[1:]:
            counter_bit[:], carry = counter_bit ^ carry, counter_bit & carry
        overflow |= carry
        if (plane + 2) % _PLANES_PER_CHECK == 0:
            active = np.flatnonzero(~overflow)
            queries, blocks, counters, overflow, query_indices = (
                state[..., active]
                for state in (queries, blocks, counters, overflow, query_indices)
            )
    match_bits = np.unpackbits(
        (~overflow).astype("<i8").view(np.uint8).reshape(-1, 8),
        axis=1,
        bitorder="little",
    )
    match_rows, match_lanes = np.nonzero(match_bits)
    return (
        query_indices[match_rows],
        blocks[match_rows] * _FINGERPRINT_BITS + match_lanes,
    )


def bucket_masks(fingerprint_count: int, radius: int) -> list[int]:
    """Return bit masks such that any two fingerprints within the radius are equal under at least one mask.

    Larger inputs use more and wider masks to keep buckets small. This does not change which fingerprints match.
    """
    bands_per_mask = 1
    while bands_per_mask < 3 and fingerprint_count > _TARGET_BUCKET_ROWS * 2 ** (
        _FINGERPRINT_BITS * bands_per_mask // (radius + bands_per_mask)
    ):
        bands_per_mask += 1
    band_masks = [
        np.bitwise_or.reduce(1 << bits)
        for bits in np.array_split(
            np.arange(_FINGERPRINT_BITS), radius + bands_per_mask
        )
    ]
    return [
        int(np.bitwise_or.reduce(subset))
        for subset in combinations(band_masks, bands_per_mask)
    ]


def find_fingerprint_edges(
    fingerprints: DataFrame, radius: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return edges between ``fingerprint`` values that form the same connected components as all pairs within the radius."""
    if not 0 <= radius < _FINGERPRINT_BITS // 2:
        raise ValueError(
            f"the distance must be from 0 to {_FINGERPRINT_BITS // 2 - 1} bits"
        )
    distinct = frames.materialize(
        fingerprints.select("fingerprint").distinct(), "distinct-fingerprints"
    )
    count = distinct.count()
    masks = bucket_masks(count, radius)
    buckets = array(
        *(xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks)
    )
    # Most buckets are tiny, so hash-partition them into cells of about half a tile each.
    cell = pmod("bucket", lit(1 + 2 * count * len(masks) // tile_rows))
    bucketed = distinct.withColumn("bucket", explode(buckets)).withColumn("cell", cell)
    salt_counts = bucketed.groupBy("cell").agg(
        frames.salt_count(F.count("*"), tile_rows).alias("slices")
    )
    return (
        frames.skew_safe_join(frames.prepare_for_udfs(bucketed), salt_counts, ["cell"])
        .withColumn("slice", frames.salt_for_key("fingerprint", "slices"))
        .withColumn("partner", explode(frames.all_salts("slices")))
        .withColumns(
            {"low": least("slice", "partner"), "high": greatest("slice", "partner")}
        )
        .drop("slices", "partner")
        .groupBy("cell", "low", "high")
        .applyInArrow(
            lambda tile: _find_tile_edges(tile, radius), "fingerprint long, root long"
        )
    )


def _assign_components(
    docs: DataFrame,
    shingle_words: int,
    radius: int,
    id_col: str,
    text_col: str,
    tile_rows: int,
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                fingerprint(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            pa.int64(),
        )

    fingerprints = frames.prepare_for_udfs(docs).select(
        frames.document_key(id_col, text_col).alias("doc"),
        compute_fingerprints(frames.sanitize_text(text_col)).alias("fingerprint"),
    )
    fingerprints = frames.materialize(fingerprints, "fingerprints")
    return with_root(
        fingerprints,
        "fingerprint",
        find_roots(find_fingerprint_edges(fingerprints, radius, tile_rows)),
    )


def _find_tile_edges(tile: pa.Table, radius: int) -> pa.Table:
    """Find edges within one slice of a cell or between two, comparing each fingerprint with its bucket's blocks."""
    tile = tile.sort_by("bucket")
    fingerprints, buckets, slices, low, high = (
        tile[name].to_numpy()
        for name in ("fingerprint", "bucket", "slice", "low", "high")
    )
    query_rows = np.flatnonzero(slices == low)
    target_rows = np.flatnonzero(slices == high)
    begin = (
        query_rows + 1
        if low[0] == high[0]
        else np.searchsorted(buckets[target_rows], buckets[query_rows], "left")
    )
    end = np.searchsorted(buckets[target_rows], buckets[query_rows], "right")
    block_counts = np.where(
        begin < end, (end - 1) // _FINGERPRINT_BITS - begin // _FINGERPRINT_BITS + 1, 0
    )
    query_rows = query_rows.repeat(block_counts)
    blocks = concat_ranges(begin // _FINGERPRINT_BITS, block_counts)
    query_indices, target_indices = find_within_radius(
        fingerprints[query_rows],
        blocks,
        to_bit_planes(fingerprints[target_rows]),
        radius,
    )
    in_bounds = target_indices < len(target_rows)
    roots = fingerprints[
        union_components(
            np.arange(len(fingerprints)),
            query_rows[query_indices[in_bounds]],
            target_rows[target_indices[in_bounds]],
        )
    ]
    return pa.table({"fingerprint": fingerprints, "root": roots}).filter(
        fingerprints != roots
    )
