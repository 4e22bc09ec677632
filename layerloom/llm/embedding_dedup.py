"""Near-duplicate embedding detection using product quantization, with exact cosine verification of every match.

Identical vectors are deduplicated first. Each vector is assigned to its nearest inverted list and probes the
nearest few. Within a list, candidates are pruned by table lookups on the members' codes, allowing for each
code's quantization error, and the rest are compared exactly. A pair is missed only if it shares no probed list.
Large lists are split into tiles, each of which emits match counts and a spanning forest rather than all pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exists,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    size,
    transform,
    when,
)

from layerloom.batches import lengths, to_matrix, to_struct, to_vectors
from layerloom.llm import frames
from layerloom.llm.arrays import bytes_and_bounds, split_at_offsets
from layerloom.llm.components import (
    find_roots,
    union_components,
    with_component_min,
    with_root,
)
from layerloom.llm.quantizer import Quantizer

TARGET_RECALL = 0.999
SAMPLE_VALUES = 2**21
TILE_ROWS = 4096

_QUERY_ROWS = 256
# Tolerance for single-precision rounding in the lookup tables.
_COSINE_TOLERANCE = 5e-3


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    group_col: str | None = None,
    recall: float = TARGET_RECALL,
    sample_values: int = SAMPLE_VALUES,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each row's id, ``n_links``, ``component_id`` (smallest id in its connected component) and ``kept`` flag.

    Rows match if they have the same group and dimension and their double-precision cosine similarity is at
    least ``threshold``. The quantizer is fitted on a sample of at most ``sample_values`` values (but at least
    one vector), and probes enough lists to reach about ``recall`` for pairs exactly at the threshold.

    A row matches nothing if its group is null or its vector is null, empty, zero or has a non-finite element.
    Duplicate rows match each other. A row with a null id can match but is never kept. Other columns are
    ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be within (0, 1]")
    group = col(group_col) if group_col else lit(0)
    rows = embeddings.select(
        col(id_col).alias("id"), group.alias("group"), col(vector_col).alias("vector")
    )
    is_valid = col("group").isNotNull() & _is_finite_nonzero("vector")
    nodes = (
        rows.filter(is_valid).groupBy("group", "vector").agg(count("*").alias("copies"))
    )
    nodes = nodes.withColumns(
        {"node": monotonically_increasing_id(), "width": size("vector")}
    )
    nodes = frames.materialize(frames.prepare_for_udfs(nodes), "distinct-vectors")

    broadcast_quantizer = nodes.sparkSession.sparkContext.broadcast(
        _fit_quantizer(nodes, threshold, recall, sample_values)
    )
    index = frames.materialize(_build_index(nodes, broadcast_quantizer), "vector-index")
    matches = frames.materialize(
        _search_index(index, broadcast_quantizer, threshold, tile_rows), "vector-links"
    )

    members = frames.skew_safe_join(
        rows.filter(is_valid), nodes, ["group", "vector"]
    ).select("id", "node", "copies")
    members = frames.skew_safe_join(
        members,
        matches.groupBy("node").agg(F.sum("links").alias("links")),
        ["node"],
        "left",
    )
    members = with_component_min(
        with_root(members, "node", find_roots(matches.select("node", "root"))), "id"
    )
    valid_rows = members.select(
        "id", col("copies") - 1 + coalesce("links", lit(0)), "first"
    )
    invalid_rows = rows.filter(~is_valid).select("id", lit(0), "id")
    result = valid_rows.union(invalid_rows).toDF(id_col, "n_links", "component_id")
    return result.withColumn(
        "kept", coalesce(col(id_col) == col("component_id"), lit(False))
    )


def _is_finite_nonzero(vector_col: str) -> Column:
    is_finite = forall(vector_col, lambda value: F.abs(value) < math.inf)
    return coalesce(
        is_finite & exists(vector_col, lambda value: value != 0), lit(False)
    )


def _l2_normalize(vectors: pa.Array) -> np.ndarray:
    """L2-normalize vectors of equal dimension, rescaling first to avoid overflow or underflow when squaring."""
    matrix = to_matrix(vectors, len(vectors[0]))
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _fit_quantizer(
    nodes: DataFrame, threshold: float, recall: float, sample_values: int
) -> Quantizer | None:
    """Fit a quantizer for the most common vector dimension, or return None if there are no vectors.

    The number of inverted lists is based on the largest group with that dimension.
    """
    group_counts = nodes.groupBy("group", "width").count()
    width_stats = group_counts.groupBy("width").agg(
        F.sum("count").alias("rows"), F.max("count").alias("largest")
    )
    most_common = width_stats.orderBy(desc("rows"), "width").first()
    if most_common is None:
        return None
    vectors = nodes.filter(col("width") == most_common.width).select("vector")
    sample = frames.bounded_sample(
        vectors, most_common.rows, max(sample_values // most_common.width, 1), "vector"
    ).toArrow()
    sample = sample if sample.num_rows else vectors.limit(1).toArrow()
    return Quantizer.fit(
        _l2_normalize(sample["vector"].combine_chunks()),
        math.isqrt(most_common.largest),
        threshold,
        recall,
    )


def _build_index(nodes: DataFrame, broadcast_quantizer: Broadcast) -> DataFrame:
    @arrow_udf("lists array<int>, codes binary, error float")
    def quantize(vectors: pa.Array) -> pa.Array:
        quantizer = broadcast_quantizer.value
        widths = lengths(vectors)
        points = np.empty((len(vectors), quantizer.centroids.shape[1]), np.float32)
        for width in np.unique(widths):
            points[widths == width] = quantizer.points(
                _l2_normalize(vectors.filter(widths == width))
            )
        list_ids = quantizer.nearest_lists(points).astype(np.int32)
        codes, errors = quantizer.encode(points, list_ids[:, 0])
        packed = split_at_offsets(codes, np.arange(len(codes) + 1) * codes.shape[1])
        return to_struct(lists=to_vectors(list_ids), codes=packed, error=errors)

    return nodes.withColumn("entry", quantize("vector")).select(
        *nodes.columns, "entry.*"
    )


def _search_index(
    index: DataFrame, broadcast_quantizer: Broadcast, threshold: float, tile_rows: int
) -> DataFrame:
    """Return ``(node, links, root)`` per tile: the number of rows each node matched and its tile-local root."""
    keys = ["group", "width", "list"]
    probes = index.withColumn("list", explode("lists")).withColumn(
        "member", col("list") == col("lists")[0]
    )
    list_sizes = probes.groupBy(*keys).agg(
        count("*").alias("queries"), count_if("member").alias("members")
    )
    list_sizes = list_sizes.filter("members > 0 and queries > 1").select(
        *keys,
        frames.salt_count(col("queries"), 4 * tile_rows).alias("query_slices"),
        frames.salt_count(col("members"), tile_rows).alias("member_slices"),
    )
    salt_columns = {
        "query_slice": frames.salt_for_key("node", "query_slices"),
        "member_slice": when(
            col("member"), frames.salt_for_key("node", "member_slices")
        ).otherwise(-1),
    }
    num_member_slices = col("member_slices")
    query_tiles = transform(
        frames.all_salts("member_slices"),
        lambda salt: col("query_slice") * num_member_slices + salt,
    )
    member_tiles = transform(
        frames.all_salts("query_slices"),
        lambda salt: salt * num_member_slices + col("member_slice"),
    )
    return (
        frames.skew_safe_join(probes, list_sizes, keys)
        .withColumns(salt_columns)
        .withColumn(
            "tile",
            explode(
                when(col("member"), array_union(query_tiles, member_tiles)).otherwise(
                    query_tiles
                )
            ),
        )
        .groupBy(*keys, "tile")
        .applyInArrow(
            lambda tile: _search_tile(tile, broadcast_quantizer.value, threshold),
            "node long, links long, root long",
        )
    )


def _search_tile(tile: pa.Table, quantizer: Quantizer, threshold: float) -> pa.Table:
    nodes, copies, errors = (
        tile[name].to_numpy() for name in ("node", "copies", "error")
    )
    unit_vectors = _l2_normalize(tile["vector"].combine_chunks())
    list_ids = (
        tile["lists"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
    )
    query_slice, member_slice = divmod(
        tile["tile"][0].as_py(), tile["member_slices"][0].as_py()
    )
    queries = np.flatnonzero(tile["query_slice"].to_numpy() == query_slice)
    members = np.flatnonzero(tile["member_slice"].to_numpy() == member_slice)
    codes = bytes_and_bounds(tile["codes"].combine_chunks())[0].reshape(len(nodes), -1)[
        members
    ]
    search_radius = (
        math.sqrt(2 - 2 * threshold) + _COSINE_TOLERANCE + errors[members, None]
    )
    is_probed = np.zeros((len(members), len(quantizer.centroids)), bool)
    np.put_along_axis(is_probed, list_ids[members], True, axis=1)

    match_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for start in range(0, len(queries), _QUERY_ROWS):
        query_indices = queries[start : start + _QUERY_ROWS]
        is_candidate = (
            quantizer.distances(
                quantizer.points(unit_vectors[query_indices]),
                tile["list"][0].as_py(),
                codes,
            )
            <= search_radius
        )
        # If two nodes probe each other's lists, count the pair only when the smaller node is the query.
        is_candidate &= (nodes[query_indices] < nodes[members, None]) | ~is_probed[
            :, list_ids[query_indices, 0]
        ]
        member_mask = is_candidate.any(axis=1)
        query_mask = is_candidate.any(axis=0)
        member_indices = members[member_mask]
        query_indices = query_indices[query_mask]
        member_hits, query_hits = np.nonzero(
            is_candidate[member_mask][:, query_mask]
            & (
                unit_vectors[member_indices] @ unit_vectors[query_indices].T
                >= threshold
            )
        )
        member_indices = member_indices[member_hits]
        query_indices = query_indices[query_hits]
        np.add.at(match_counts, member_indices, copies[query_indices])
        np.add.at(match_counts, query_indices, copies[member_indices])
        roots = union_components(roots, member_indices, query_indices)
    return pa.table(
        {"node": nodes, "links": match_counts, "root": nodes[roots]}
    ).filter(match_counts > 0)
