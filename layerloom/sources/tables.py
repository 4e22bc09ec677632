"""Schemas and I/O helpers for the Parquet tables in a data directory."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from layerloom.session import apply_default_settings

SCHEMAS = {
    "digit_lines": "line_id bigint, folder string, file_name string, line string",
    "digit_images": (
        "image_id bigint, writer_id bigint, folder string, captured_at timestamp, pixels array<double>, label int"
    ),
    "scan_feed": (
        "scan_id bigint, writer_id bigint, scanned_at timestamp, received_at timestamp, "
        "vec struct<width: int, indices: array<int>, vals: array<double>>"
    ),
    "scan_labels": "scan_id bigint, label int, labelled_at timestamp",
    "prediction_log": "log_id bigint, image_id bigint, run_name string, scored_at timestamp, prediction array<double>",
    "output_lines": "run_name string, line string",
    "vector_examples": (
        "example_id bigint, site_id bigint, task string, folder string, recorded_at timestamp, "
        "features array<double>, target array<double>"
    ),
    "packed_examples": "packed_id bigint, input_size int, packed array<double>",
    "flat_models": "model_name string, topology array<int>, weights array<double>",
    "site_models": "model_id bigint, site_id bigint, saved_at timestamp, topology array<int>",
    "site_weights": "model_id bigint, layer int, src int, dst int, weight double",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# Maximum input file bytes per micro-batch when processing a backlog.
MAX_BYTES_PER_BATCH = 64 * 2**30

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return (
        apply_default_settings(spark)
        .read.schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream. Uses a glob because a plain streaming source path cannot be a single file."""
    return stream_parquet(
        spark, f"{escape_glob(data_dir)}/{{{name}.parquet}}", SCHEMAS[name]
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return _GLOB_CHARACTER.sub(r"\\\g<0>", str(path))


def stream_parquet(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory."""
    return (
        apply_default_settings(spark)
        .readStream.schema(schema)
        .option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
        .parquet(path)
    )


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as a new Parquet table and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def report_table(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a small number of report rows, ignoring keys that are not in the schema."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )
