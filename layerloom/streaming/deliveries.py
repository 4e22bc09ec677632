"""Deduplication for streams with at-least-once delivery."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from layerloom.session import ship_package


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], event_time: str, max_delay: str | None
) -> DataFrame:
    """Keep the first row for each key, assuming that rows with the same key are exact duplicates.

    Without ``max_delay``, every key stays in state, so duplicates are always dropped and late rows are
    always kept. With a watermark delay such as "4 days", state is bounded, but rows later than that may be lost.

    Streaming deduplication has no map-side step, so each task first deduplicates within each Arrow batch of keys
    (10,000 rows by default). During a retry storm, a row then reaches its state partition only once per batch.
    Only the key columns are sent to Python, so the size of the other columns does not affect worker memory.
    """
    ship_package(stream.sparkSession)
    keys = list(keys)
    is_first = arrow_udf(_first_occurrence_mask, "boolean").asNondeterministic()
    locally_deduplicated = stream.filter(is_first(*keys))
    if max_delay is None:
        return locally_deduplicated.dropDuplicates(keys)
    return locally_deduplicated.withWatermark(event_time, max_delay).dropDuplicates(
        sorted({*keys, event_time})
    )


def _first_occurrence_mask(*keys: pa.Array) -> pa.Array:
    row_ids = np.arange(len(keys[0]))
    names = [f"key_{i}" for i in range(len(keys))]
    first_rows = (
        pa.table([*keys, row_ids], [*names, "row"])
        .group_by(names, use_threads=False)
        .aggregate([("row", "min")])
    )
    return pa.array(np.isin(row_ids, first_rows["row_min"].to_numpy()))
