"""The output text format: each line holds a prediction and its target as ``([p0,p1,...],[t0,t1,...])``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    format_string,
    get,
    length,
    split,
    substring,
    when,
)

from layerloom.functions.vectors import all_finite
from layerloom.sources.text import DECIMAL

_LIST_PATTERN = rf"\[{DECIMAL}(?:,{DECIMAL})*+\]"
_PAIR_PATTERN = rf"\A\({_LIST_PATTERN},{_LIST_PATTERN}\)\z"


def write_pairs(scored: DataFrame, path: str) -> None:
    """Write each row's ``prediction`` and ``target`` as text to a new directory. Values round-trip exactly."""
    serialized = (
        array_join(col(name).cast("array<string>"), ",")
        for name in ("prediction", "target")
    )
    scored.select(format_string("([%s],[%s])", *serialized)).write.text(path)


def parse_pairs(lines: DataFrame) -> DataFrame:
    """Add ``prediction`` and ``target``; both null unless ``line`` holds two equal-length lists of finite numbers."""
    vector_strings = split(substring("line", 3, length("line") - 4), r"\],\[")
    split_df = lines.withColumn(
        "_halves", when(col("line").rlike(_PAIR_PATTERN), vector_strings)
    )
    columns = ("prediction", "target")
    parsed_df = split_df.withColumns(
        {
            name: split(get("_halves", i), ",").try_cast("array<double>")
            for i, name in enumerate(columns)
        }
    )
    is_valid = (
        (array_size("prediction") == array_size("target"))
        & all_finite("prediction")
        & all_finite("target")
    )
    return parsed_df.withColumns(
        {name: when(is_valid, col(name)) for name in columns}
    ).drop("_halves")
