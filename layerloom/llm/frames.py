"""DataFrame helpers shared by the corpus operators: materialization, skewed joins, salting and sampling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from layerloom.session import overridden, ship_package, apply_default_settings, unset
from layerloom.sources.folders import work_folder
from layerloom.sources.tables import write_and_read

# Upstream shuffle files are no longer needed once a table is written, so clean them up to free disk space.
_STAGING_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def stored(
    frame: DataFrame, path: str, settings: Mapping[str, str] | None = None
) -> DataFrame:
    """Write a DataFrame to a new Parquet table and read it back.

    ``settings`` apply for the duration of the write, unless they are already set on the session.
    """
    spark = apply_default_settings(frame.sparkSession)
    with overridden(spark, unset(spark, {**_STAGING_SETTINGS, **(settings or {})})):
        return write_and_read(frame, path)


def materialize(
    frame: DataFrame, label: str, settings: Mapping[str, str] | None = None
) -> DataFrame:
    """Compute a frame once, into a table under ``spark.checkpoint.dir`` that outlives any executor."""
    return stored(frame, work_folder(frame.sparkSession, label), settings)


def prepare_for_udfs(frame: DataFrame) -> DataFrame:
    """Ship this package to the executors, configure bounded batch sizes, and return ``frame`` unchanged."""
    ship_package(apply_default_settings(frame.sparkSession))
    return frame


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit(""))


def document_key(id_col: str, text_col: str) -> Column:
    """Build a key that sorts documents by id, nulls last, with a hash to distinguish texts that share an id."""
    return struct(
        isnull(id_col).alias("unnamed"),
        col(id_col).alias("id"),
        xxhash64(text_col).alias("hash"),
    )


def wrapped(frame: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with the added ``columns``."""
    return frame.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unwrap_columns(
    frame: DataFrame, columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Flatten the ``row`` struct. ``columns`` replace fields of the same name and are otherwise appended."""
    row = col("row")
    for name, column in (columns or {}).items():
        row = row.withField(name, column)
    return frame.select(row.alias("row")).select("row.*")


def skew_safe_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose keys may be arbitrarily skewed, to a table with one row per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle. Also
    joining on the key hash forces a shuffle of a table that was just aggregated by those keys.
    """
    key_hash = F.hash(*keys)
    return (
        rows.withColumn("route", key_hash)
        .join(table.withColumn("route", key_hash), ["route", *keys], how)
        .drop("route")
    )


def salt_count(rows: Column, rows_per_salt: int) -> Column:
    """Return the number of salt buckets needed for a group with the given row count."""
    return ceil(rows / rows_per_salt)


def salt_for_key(key: str, salt_count_col: str) -> Column:
    return pmod(xxhash64(key), col(salt_count_col))


def all_salts(salt_count_col: str) -> Column:
    return sequence(lit(0).cast("long"), col(salt_count_col) - 1)


def bounded_sample(
    frame: DataFrame, row_count: int, max_rows: int, *keys: str
) -> DataFrame:
    """Sample at most ``max_rows`` of a DataFrame's ``row_count`` rows, selected and ordered by the hash of ``keys``.

    Rows are prefiltered before sorting, so the total output across tasks stays on the order of ``max_rows``.
    """
    key_hash = xxhash64(*keys)
    return (
        frame.filter(pmod(key_hash, lit(max(row_count, 1))) < 2 * max_rows)
        .orderBy(key_hash)
        .limit(max_rows)
    )
