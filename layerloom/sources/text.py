"""Line-based readers and writers for directories of headerless text files, and the regex for their numbers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
)

from layerloom.session import apply_default_settings
from layerloom.sources.tables import MAX_BYTES_PER_BATCH

# An ASCII decimal with optional sign, fraction and exponent. The quantifiers are possessive, so that
# matching a line never backtracks or recurses, however long the line is.
DECIMAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"

# A DataFrame of lines, the path of one text directory, or a mapping of directory names to paths.
LineSource = DataFrame | str | Mapping[str, str]


def load_lines(
    spark: SparkSession, source: LineSource, name_column: str = "folder"
) -> DataFrame:
    """Read text directories as ``line_id``, the directory name, ``file_name`` and ``line``.

    A DataFrame source is returned unchanged. Text files have no IDs, so the generated ``line_id``
    is unique within one read but not stable across reads.
    """
    if isinstance(source, DataFrame):
        return source
    paths = source if isinstance(source, Mapping) else paths_by_folder_name([source])
    read_text = apply_default_settings(spark).read.text
    dfs = (
        read_text(path).select(lit(name).alias(name_column), *_file_and_line())
        for name, path in paths.items()
    )
    return reduce(DataFrame.unionByName, dfs).select(
        monotonically_increasing_id().alias("line_id"), "*"
    )


def paths_by_folder_name(paths: list[str]) -> dict[str, str]:
    """Return the paths keyed by basename, or by full path if any basenames collide."""
    by_basename = {path.rstrip("/").rpartition("/")[2]: path for path in paths}
    return (
        by_basename
        if len(by_basename) == len(set(paths))
        else {path: path for path in paths}
    )


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream ``file_name`` and ``line`` from text files as they arrive in a directory."""
    lines = (
        apply_default_settings(spark)
        .readStream.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
        .text(path)
    )
    return lines.select(*_file_and_line())


def export_lines(lines: DataFrame, path: str) -> str:
    """Write the ``line`` column to a new directory of text files and return its path."""
    lines.select("line").write.text(path)
    return path


def export_folders(lines: DataFrame, names: Iterable[str], root: str) -> dict[str, str]:
    """Write each named ``folder``'s lines to its own directory under ``root`` and return the paths by name."""
    return {
        name: export_lines(lines.filter(col("folder") == name), f"{root}/{name}")
        for name in names
    }


def _file_and_line() -> list[Column]:
    """Return the decoded ``file_name`` and the ``line`` column.

    Spark reports file names URI-encoded, where a plus sign is literal and must not be decoded as a space.
    """
    escaped = replace("_metadata.file_name", lit("+"), lit("%2B"))
    return [url_decode(escaped).alias("file_name"), col("value").alias("line")]
