"""Skew-resistant deduplication, key filtering and joins."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from layerloom.session import ship_package
from layerloom.sources.folders import checkpoint_dataframe

# Maximum number of 8-byte keys to broadcast; larger key sets use a shuffle join.
MAX_BROADCAST_KEYS = 5_000_000

_ORDER = ("key", "at", "is_event", "id")


def latest_per_key(
    frame: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest values in the ``order`` columns.

    Uses an aggregation instead of a window, so each task shuffles at most one row per key.
    """
    value_cols = [name for name in frame.columns if name not in keys]
    latest_df = frame.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order)).alias("winner")
    )
    return latest_df.select(*keys, "winner.*").select(*frame.columns)


def broadcast_if_small(keys: DataFrame, key_count: int) -> DataFrame:
    """Add a broadcast hint to ``keys`` if ``key_count`` is within the limit, to avoid shuffling the other side."""
    return broadcast(keys) if key_count <= MAX_BROADCAST_KEYS else keys


def filter_by_keys(frame: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``frame`` with ``keys``, which should be materialized because it is read twice."""
    return frame.join(broadcast_if_small(keys, keys.count()), keys.columns, "left_semi")


def prefilter_if_broadcastable(frame: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter a join input to the rows that match ``keys``, if ``keys`` is small enough to broadcast.

    A shuffle semi-join would leave ``frame`` partitioned by key, preventing the later join from splitting a hot key.
    """
    can_broadcast = keys.count() <= MAX_BROADCAST_KEYS
    return (
        frame.join(broadcast(keys), keys.columns, "left_semi")
        if can_broadcast
        else frame
    )


class AsOfColumns(NamedTuple):
    """Column names for an as-of join of events to versions. Ties on version time go to the highest version id."""

    key: str
    event_id: str
    event_time: str
    version_id: str
    version_time: str


def as_of_join(
    events: DataFrame, versions: DataFrame, key: str, **columns: str
) -> DataFrame:
    """Add to each event the ``version_id`` of its key's latest version at or before the event time.

    The id is null if no version matches or the event's key or time is null. See ``AsOfColumns`` for ``columns``.
    """
    on = AsOfColumns(key, **columns)
    return map_as_of(
        events,
        versions.select(key, on.version_time, on.version_id),
        on,
        lambda _, version_rows, version_indices: [
            pc.struct_field(version_rows, on.version_id).take(version_indices)
        ],
        versions.select(on.version_id).schema,
    )


def map_as_of(
    events: DataFrame,
    versions: DataFrame,
    on: AsOfColumns,
    compute: Callable[[pa.StructArray, pa.StructArray, pa.Array], list[pa.Array]],
    added_schema: StructType,
    version_size: Column | None = None,
) -> DataFrame:
    """Add columns computed from each event and the version in effect at the event time.

    ``compute(events, versions, version_indices)`` receives a batch of events, full rows of ``versions``, and each
    event's index into those rows (null if unmatched). This avoids sending a copy of the version with every event.

    Both sides are unioned into one timeline and evenly range-partitioned, which spreads a hot key over many
    tasks. Each partition is scanned locally, starting from the last version that precedes it. These carryover
    versions are broadcast if their total ``version_size`` (values per version, 1 by default) is small enough,
    in which case the events are shuffled only once. Otherwise a shuffle join is used.
    """
    ship_package(events.sparkSession)
    version_rows = versions.dropna(subset=[on.key, on.version_time])
    version_rows = version_rows.select(
        on.key, on.version_time, lit(False), on.version_id, struct("*")
    ).toDF(*_ORDER, "version")
    event_rows = events.select(
        on.key, on.event_time, lit(True), on.event_id, struct("*")
    ).toDF(*_ORDER, "event")
    timeline_df = version_rows.unionByName(
        event_rows, allowMissingColumns=True
    ).repartitionByRange(*_ORDER)
    position_cols = {
        "slice": spark_partition_id(),
        "row": monotonically_increasing_id(),
    }
    # Range boundaries are sampled. Checkpoint so that both consumers below see the same partitions.
    partitioned_df = checkpoint_dataframe(
        timeline_df.sortWithinPartitions(*_ORDER).withColumns(position_cols)
    )

    version_key = when(~col("is_event"), struct("key", "at", "id"))
    bounds_df = partitioned_df.groupBy("slice").agg(
        F.min("row").alias("row"), F.max(version_key).alias("last")
    )
    # This global window processes only one row per partition.
    previous_key = F.max("last").over(
        Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = bounds_df.select("row", previous_key.alias("mark")).join(
        version_rows.withColumn("mark", version_key), "mark"
    )
    carryover_df = checkpoint_dataframe(
        carryover_df.select("row", "version").dropDuplicates(["row"])
    )
    size_expr = lit(1) if version_size is None else version_size
    carryover_size = (
        carryover_df.select("version.*").agg(F.sum(size_expr)).first()[0] or 0
    )
    joined_df = partitioned_df.join(
        broadcast_if_small(carryover_df.toDF("row", "carried"), carryover_size),
        "row",
        "left",
    )
    if carryover_size > MAX_BROADCAST_KEYS:
        joined_df = joined_df.repartition("slice").sortWithinPartitions("row")
    schema = StructType(events.schema.fields + added_schema.fields).toNullable()
    map_fn = partial(_map_as_of_partition, on.key, compute, schema.names)
    version_or_carryover = coalesce("version", "carried")
    return joined_df.select(
        "key",
        "is_event",
        _fill_null_arrays(col("event"), events.schema).alias("event"),
        version_or_carryover.isNotNull().alias("has_version"),
        _fill_null_arrays(version_or_carryover, versions.schema).alias("version"),
    ).mapInArrow(map_fn, schema)


def _fill_null_arrays(row: Column, schema: StructType) -> Column:
    """Replace a null struct with one whose array fields are empty and whose other fields are null.

    Spark's Arrow writer takes quadratic time on consecutive null arrays, but not on empty ones.
    """
    defaults = (
        array() if isinstance(field.dataType, ArrayType) else lit(None)
        for field in schema
    )
    return coalesce(row, struct(*defaults).cast(schema.toNullable()))


def _map_as_of_partition(
    key: str, compute: Callable, names: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    versions = None
    for batch in batches:
        carryover = (
            pa.nulls(1, batch["version"].type) if versions is None else versions[-1:]
        )
        versions = pa.concat_arrays(
            [carryover, batch["version"].filter(batch["has_version"])]
        )
        latest_indices = pc.cumulative_sum(batch["has_version"].cast(pa.int64()))
        version_indices = pc.if_else(
            pc.equal(pc.struct_field(versions, key).take(latest_indices), batch["key"]),
            latest_indices,
            None,
        )
        if len(events := batch["event"].filter(batch["is_event"])):
            added_cols = compute(
                events, versions, version_indices.filter(batch["is_event"])
            )
            yield pa.record_batch([*events.flatten(), *added_cols], names)
