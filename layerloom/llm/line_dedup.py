"""Corpus-wide removal of exact and near-duplicate lines with MinHash (Broder, 1997), using only built-in functions.

1. Identical lines are deduplicated, and each distinct line gets a signature over its character shingles.
2. Lines that match on a signature band share an LSH bucket. Each is compared with the bucket's pivot (the
   ``leader`` column) by exact Jaccard similarity, and union-find merges the matches into components.
3. Members still outside their pivot's component are compared with the pivot's other members, in tiles of
   bounded size. This accounts for every edge within a bucket while avoiding an all-pairs comparison of
   each near-duplicate group.
4. The first occurrence in the corpus is kept for each connected component.

Lines and shingles are identified by 64-bit hashes.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_size,
    bit_or,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    encode,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    ltrim,
    make_valid_utf8,
    max_by,
    posexplode_outer,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from layerloom.llm import frames
from layerloom.llm.components import find_roots, with_root

_BLANKS = " \t\x0b\x0c\r"
_CHARACTER_BYTES = 4
_LARGE_BUCKET = 8
# Sample one in this many lines to detect hot buckets. This affects only work distribution, never the result.
_CROWD_SAMPLING = 256
_MAX_CROWDS = 10_000
_ROUNDING = 1e-9
# Multiples of this constant differ in their high bits, so as XOR masks they select different minimum shingles.
_GOLDEN = 0x9E3779B97F4A7C15

# Hashes and distinct lines have high cardinality, so Parquet dictionary encoding is wasted work.
_PLAIN_COLUMNS = {"parquet.enable.dictionary": "false"}
# Every shingle probes the aggregation hash map for its line. Size the fast hash map to hold a task's lines.
_SIGNATURE_SETTINGS = {
    **_PLAIN_COLUMNS,
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "19",
}


class LineMatchConfig(NamedTuple):
    """Similarity threshold and MinHash LSH parameters for matching lines.

    Lines with similarity ``s`` share a bucket with a probability of about ``1 - (1 - s ** rows) ** bands``. The
    defaults give 99.5% at 0.8 (about 94% for lines under 30 characters) and over 99.99% at 0.9. Increasing
    ``rows`` reduces false-positive candidates in a larger corpus but requires more ``bands`` for the same recall.
    """

    threshold: float = 0.8
    shingle_chars: int = 8
    bands: int = 10
    rows: int = 4
    tile_rows: int = 256


def dedup_lines(
    docs: DataFrame,
    config: LineMatchConfig = LineMatchConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove duplicate lines from each text and add ``n_lines`` and ``n_removed``, preserving all rows and columns.

    Lines are split on ``\\n`` and compared without normalization or truncation; a line shorter than a shingle
    only matches exactly. The first occurrence is kept, ordered by id (nulls last) and then by position. Blank
    lines are always kept. Null text stays null and has no lines; text with all lines removed becomes empty.
    Rows with the same id and text count as one document and get the same result. Existing ``n_lines`` and
    ``n_removed`` columns are overwritten, and empty input produces empty output.
    """
    if not 0 < config.threshold <= 1 or min(config[1:]) < 1:
        raise ValueError("the threshold must be within (0, 1], and all sizes positive")
    split_docs = frames.wrapped(
        docs, doc=frames.document_key(id_col, text_col), lines=split(text_col, "\n")
    )
    lines = split_docs.select(
        "doc", posexplode_outer("lines").alias("position", "line")
    )
    lines = lines.filter(~_is_blank(col("line"))).withColumn(
        "line_id", xxhash64("line")
    )
    lines, roots = _match_lines(lines, config)
    first_occurrences = _get_positions_to_keep(lines, roots)
    blank_positions = array_compact(
        transform("lines", lambda line, position: when(_is_blank(line), position))
    )
    retained_positions = sort_array(concat(blank_positions, coalesce("kept", array())))
    line_count = coalesce(array_size("lines"), lit(0))
    return frames.unwrap_columns(
        frames.wrapped(docs, doc=frames.document_key(id_col, text_col))
        .withColumn("route", F.hash("doc"))
        .join(first_occurrences.hint("shuffle_hash"), ["route", "doc"], "left")
        .withColumn("lines", split(col("row")[text_col], "\n"))
        .withColumn("staying", retained_positions),
        {
            text_col: array_join(
                transform("staying", lambda position: get("lines", position)), "\n"
            ),
            "n_lines": line_count.cast("long"),
            "n_removed": (line_count - coalesce(array_size("staying"), lit(0))).cast(
                "long"
            ),
        },
    )


def find_line_components(lines: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Return the connected components of similar ``(line_id, line)`` rows, in the ``find_roots`` format."""
    return _match_lines(lines, config)[1]


def _match_lines(
    lines: DataFrame, config: LineMatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the first row of each distinct line, ordered by the other columns, and the connected components.

    ``line`` and ``shared`` are null unless the line shares a bucket. A row with those nulls is its own root.
    """
    order_cols = lines.drop("line_id", "line").columns
    distinct_lines = (
        lines.groupBy("line_id")
        .agg(
            F.min(struct(*order_cols, "line")).alias("first"),
            count("*").alias("copies"),
        )
        # Always true. It makes both consumers below need the same aggregates, so Spark reuses one shuffle.
        .filter("copies > 0")
        .select("line_id", "first.*", "copies")
    )
    shared_buckets = _find_shared_buckets(
        line_buckets(distinct_lines, config), _find_hot_buckets(lines, config)
    ).hint("shuffle_hash")
    annotated = distinct_lines.join(shared_buckets, "line_id", "left").withColumn(
        "line", when(isnotnull("shared"), col("line"))
    )
    lines = frames.materialize(annotated, "lines", _SIGNATURE_SETTINGS)

    candidates = lines.filter(isnotnull("shared"))
    comparisons = _compare_with_pivots(
        _pair_with_pivots(candidates), candidates, config
    )
    comparisons = frames.materialize(comparisons, "compared-lines", _PLAIN_COLUMNS)
    roots = find_roots(comparisons.filter("alike").select("line_id", "leader"))
    merged = find_roots(_link_bucket_members(comparisons, roots, config))
    return lines, with_root(roots.toDF("node", "parent"), "parent", merged).select(
        "node", "root"
    ).union(merged)


def _find_hot_buckets(lines: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Return a bounded number of the largest buckets, with their sampled line counts in ``seen``."""
    sample = lines.filter(col("line_id") % _CROWD_SAMPLING == 0).dropDuplicates(
        ["line_id"]
    )
    bucket_counts = (
        line_buckets(sample, config).groupBy("bucket").agg(count("*").alias("seen"))
    )
    return (
        bucket_counts.filter(col("seen") > _LARGE_BUCKET)
        .orderBy(desc("seen"), "bucket")
        .limit(_MAX_CROWDS)
    )


def _find_shared_buckets(buckets: DataFrame, hot_buckets: DataFrame) -> DataFrame:
    """Collect each line's ``shared`` buckets and their sizes (``lines``), omitting lines that share none.

    Hot buckets are already known to be shared, so their rows are salted across tasks to avoid skew. Their
    ``lines`` value is the sampled count, which is enough to classify them as large.
    """
    partition_key = when(isnull("seen"), col("bucket")).otherwise(
        xxhash64("bucket", "line_id")
    )
    return (
        buckets.join(broadcast(hot_buckets), "bucket", "left")
        .withColumn(
            "lines",
            coalesce("seen", count("*").over(Window.partitionBy(partition_key))),
        )
        .filter("lines > 1")
        .repartition("line_id")
        .groupBy("line_id")
        .agg(collect_list(struct("bucket", "lines")).alias("shared"))
    )


def _get_positions_to_keep(lines: DataFrame, roots: DataFrame) -> DataFrame:
    """Collect the position of each component's first occurrence into ``kept``, grouped by ``route`` and ``doc``."""
    is_candidate = isnotnull("shared")
    first_occurrences = (
        with_root(lines.filter(is_candidate), "line_id", roots)
        .groupBy("root")
        .agg(F.min(struct("doc", "position")).alias("first"))
        .select("first.*")
        .union(lines.filter(~is_candidate).select("doc", "position"))
    )
    # The collect_list aggregation sorts by its keys. A leading integer key avoids nearly all struct comparisons.
    partitioned = first_occurrences.withColumn("route", F.hash("doc")).repartition(
        "route", "doc"
    )
    return partitioned.groupBy("route", "doc").agg(
        collect_list("position").alias("kept")
    )


def line_buckets(lines: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Return a ``(line_id, bucket)`` row for each band of each line's MinHash signature.

    As in one-permutation hashing (Li et al., 2012), a line's shingles are hashed into bins, and the rows of
    a band are the minima of different bins. Each shingle therefore costs one comparison per band instead of
    one per row. There is one extra bin, and the excluded bin rotates across bands, so an outlier shingle
    that is alone in its bin cannot change every band of a short line.
    """
    num_bins = config.rows + 1
    xor_masks = [band * _GOLDEN % 2**64 - 2**63 for band in range(config.bands)]
    shingle_bytes = config.shingle_chars * _CHARACTER_BYTES
    last_start = greatest(length("characters") - (shingle_bytes - 1), lit(1))
    shingles = (
        lines.select("line_id", _encode_fixed_width("line").alias("characters"))
        .withColumn(
            "start", explode(sequence(lit(1), last_start, lit(_CHARACTER_BYTES)))
        )
        .select(
            "line_id",
            xxhash64(substring("characters", col("start"), shingle_bytes)).alias(
                "shingle"
            ),
        )
    )
    bin_id = shiftright(col("shingle").bitwiseAND(0xFFFF) * num_bins, 16)
    # Grouping by bin first spreads a line's bins across the hash map and reduces collisions.
    minima = shingles.groupBy(bin_id.alias("part"), "line_id").agg(
        *(
            F.min(col("shingle").bitwiseXOR(mask)).alias(f"least_{band}")
            for band, mask in enumerate(xor_masks)
        )
    )
    band_hashes = [
        bit_xor(when(col("part") != band % num_bins, xxhash64(f"least_{band}")))
        for band in range(config.bands)
    ]
    signatures = minima.groupBy("line_id").agg(array(*band_hashes).alias("bands"))
    return signatures.select("line_id", explode_outer("bands").alias("bucket")).dropna()


def _pair_with_pivots(lines: DataFrame) -> DataFrame:
    """Pair each line with its pivots, adding a bitmap of their ``buckets`` that have other non-pivot members.

    The most frequent line is the pivot, since the rest are likely its variants. Large buckets break ties
    independently, so that one outlier does not become the pivot of all of a group's buckets.
    """
    tiebreaker = when(
        col("lines") > _LARGE_BUCKET, xxhash64("line_id", "bucket")
    ).otherwise(col("line_id"))
    members = lines.select("line_id", "copies", inline("shared"))
    pivots = members.groupBy("bucket").agg(
        max_by("line_id", struct("copies", tiebreaker)).alias("leader")
    )
    pairs = frames.skew_safe_join(
        members, pivots.hint("shuffle_hash"), ["bucket"]
    ).filter("line_id != leader")
    bucket_bit = expr("if(lines > 2, shiftleft(1L, int(bucket & 63)), 0)")
    return pairs.groupBy("line_id", "leader").agg(bit_or(bucket_bit).alias("buckets"))


def _compare_with_pivots(
    pairs: DataFrame, texts: DataFrame, config: LineMatchConfig
) -> DataFrame:
    """Compare each line with its pivot by exact Jaccard similarity.

    ``inside`` and ``outside`` count the line's shingles that are and are not in the pivot, ``alike`` flags a
    match, and ``difference`` is the symmetric difference of the shingle sets (null when ``buckets`` is 0).
    """
    lines = texts.select("line_id", "line")
    overlap = col("inside")
    line_shingles = _shingle_hashes("line", config)
    pivot_shingles = _shingle_hashes("leader_line", config)
    return (
        frames.skew_safe_join(
            pairs.join(lines, "line_id"),
            lines.toDF("leader", "leader_line"),
            ["leader"],
        )
        .select(
            *pairs.columns,
            array_distinct(line_shingles).alias("own"),
            pivot_shingles.alias("led"),
        )
        .withColumns(
            {"gained": array_except("own", "led"), "lost": array_except("led", "own")}
        )
        .withColumn("inside", size("own").cast("long") - size("gained"))
        .select(
            *pairs.columns,
            overlap,
            size("gained").alias("outside"),
            _meets_jaccard_threshold(
                overlap, overlap + size("gained") + size("lost"), config
            ).alias("alike"),
            when(col("buckets") != 0, concat("gained", "lost")).alias("difference"),
        )
    )


def _link_bucket_members(
    comparisons: DataFrame, roots: DataFrame, config: LineMatchConfig
) -> DataFrame:
    """Return the pairs of roots connected by two similar lines that share a pivot and a bucket.

    Two lines differ in exactly those shingles where one differs from the pivot and the other does not. Their
    exact similarity can therefore be computed from their symmetric differences with the pivot, which are small.
    """
    comparisons = comparisons.filter("buckets != 0")
    non_pivots = with_root(
        comparisons.drop("difference"), "leader", roots
    ).withColumnRenamed("root", "leader_root")
    non_pivots = with_root(non_pivots, "line_id", roots).withColumn(
        "stray", col("root") != col("leader_root")
    )
    non_pivots = frames.materialize(non_pivots, "followers", _PLAIN_COLUMNS)
    salt_counts = non_pivots.groupBy("leader").agg(
        frames.salt_count(count("*"), config.tile_rows).alias("member_slices"),
        frames.salt_count(count_if("stray"), config.tile_rows).alias("stray_slices"),
    )
    members = frames.skew_safe_join(
        non_pivots, salt_counts.filter("stray_slices > 0"), ["leader"]
    ).hint("shuffle_hash")
    members = members.join(
        comparisons.select("line_id", "leader", "difference"), ["line_id", "leader"]
    )

    def salt_join_side(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return df.select(
            *("leader", "buckets", "root", "stray", "inside", "outside", "difference"),
            frames.salt_for_key("line_id", f"{side}_slices").alias(f"{side}_slice"),
            explode(frames.all_salts(f"{other_side}_slices")).alias(
                f"{other_side}_slice"
            ),
        )

    total_size = expr("a.inside + a.outside + b.inside + b.outside")
    max_overlap = expr("least(a.inside, b.inside) + least(a.outside, b.outside)")
    common_diff_size = size(array_intersect("a.difference", "b.difference"))
    symmetric_diff_size = (
        size("a.difference") + size("b.difference") - 2 * common_diff_size
    )
    join_condition = (
        expr(
            "a.leader = b.leader and a.stray_slice = b.stray_slice and a.member_slice = b.member_slice"
        )
        & expr("(a.buckets & b.buckets) != 0 and (not b.stray or a.root < b.root)")
        & _meets_jaccard_threshold(max_overlap, total_size - max_overlap, config)
        & (
            symmetric_diff_size * (1 + config.threshold)
            <= total_size * (1 - config.threshold) + 2 * _ROUNDING
        )
    )
    unmatched = salt_join_side(members.filter("stray"), "stray", "member")
    candidates = salt_join_side(members, "member", "stray")
    return (
        unmatched.alias("a")
        .join(candidates.alias("b").hint("merge"), join_condition)
        .select("a.root", "b.root")
    )


def _encode_fixed_width(line: str) -> Column:
    """Encode a line as UTF-32, so shingles can be sliced by byte offset without scanning from the start."""
    return encode(make_valid_utf8(line), "UTF-32")


def _shingle_hashes(line: str, config: LineMatchConfig) -> Column:
    """Return the hashes of all shingles in a line, including duplicates."""
    width = config.shingle_chars * _CHARACTER_BYTES

    def hash_shingles(encoded: Column) -> Column:
        starts = sequence(
            lit(1),
            greatest(length(encoded) - (width - 1), lit(1)),
            lit(_CHARACTER_BYTES),
        )
        return transform(
            starts, lambda start: xxhash64(substring(encoded, start, width))
        )

    # A binary column is copied in full each time a lambda reads it. Passing it as a lambda argument avoids that.
    return transform(array(_encode_fixed_width(line)), hash_shingles)[0]


def _meets_jaccard_threshold(
    intersection_size: Column, union_size: Column, config: LineMatchConfig
) -> Column:
    return intersection_size + _ROUNDING >= union_size * config.threshold


def _is_blank(line: Column) -> Column:
    return ltrim(line, lit(_BLANKS)) == ""
