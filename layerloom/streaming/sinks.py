"""Streaming sinks that can be restarted without losing or duplicating rows.

Each job stores its checkpoint and output table in one folder, so the two stay in sync. Without a trigger
``interval``, a query processes the available data and stops; a restart resumes from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, zeroifnull
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from layerloom.session import overridden, unset
from layerloom.sources.folders import is_local
from layerloom.sources.keyed_table import KeyedTable

# RocksDB lets state exceed the heap, which unbounded lateness requires. Changelog checkpointing commits only changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def table_path(folder: str) -> str:
    return f"{folder}/table"


def append_rows(
    stream: DataFrame,
    folder: str,
    interval: str | None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream to the folder's Parquet table with exactly-once semantics."""
    writer = (
        stream.writeStream.format("parquet")
        .option("path", table_path(folder))
        .partitionBy(*partition_by)
    )
    return _start_query(stream, writer, folder, interval)


def foreach_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch and its 1-based number. A restart may replay the last batch.

    Spark disables adaptive query execution for stateful streams. It is re-enabled while ``handler`` runs,
    so join strategies are chosen from runtime statistics and skewed partitions are split.
    """

    def process_with_aqe(batch: DataFrame, batch_id: int) -> None:
        with overridden(batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            handler(batch, batch_id + 1)

    return _start_query(
        stream,
        stream.writeStream.outputMode(mode).foreachBatch(process_with_aqe),
        folder,
        interval,
    )


def materialize_batch(batch: DataFrame) -> None:
    """Evaluate a batch and discard the output. Stateful operators commit state only when the batch is evaluated."""
    batch.write.format("noop").mode("append").save()


def add_to_totals(table: KeyedTable, batch_sums: DataFrame, batch_no: int) -> None:
    """Add a batch's per-key sums to the stored running totals.

    Rows are versioned by ``batch_no``, the last batch they include, so replaying a batch is idempotent.
    """
    metric_columns = [name for name in batch_sums.columns if name not in table.keys]
    join_condition = [
        col(f"new.{key}").eqNullSafe(col(f"old.{key}")) for key in table.keys
    ]
    joined = batch_sums.alias("new").join(
        table.read().alias("old"), join_condition, "left"
    )
    keys = (f"new.{key}" for key in table.keys)
    totals = (
        (col(f"new.{name}") + zeroifnull(f"old.{name}")).alias(name)
        for name in metric_columns
    )
    updates = joined.filter(zeroifnull("old.batch_no") < batch_no)
    table.upsert(
        updates.select(*keys, *totals, lit(batch_no).cast("bigint").alias("batch_no"))
    )


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Stop a query at the end of a ``with`` block."""
    try:
        yield query
    finally:
        query.stop()


def await_backlog(query: StreamingQuery) -> None:
    """Block until a running query has processed all data that arrived before this call."""
    # The first wait can return early if a trigger polled the source just before the data arrived.
    for _ in range(2):
        query.processAllAvailable()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    with ExitStack() as stack:
        active_queries = [stack.enter_context(running(query)) for query in queries]
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]


def state_partitions(spark: SparkSession) -> int:
    """Return the number of state partitions, taken from the session's shuffle partition setting.

    The number is fixed when a query first starts, so size it for future growth. A local session with no
    explicit setting uses one partition per core instead, since each partition commits files in every batch.
    """
    if spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None and is_local(
        spark.sparkContext.master
    ):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))


def _start_query(
    stream: DataFrame, writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    spark = stream.sparkSession
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with overridden(
        spark,
        {
            **unset(spark, _STATE_SETTINGS),
            _SHUFFLE_PARTITIONS_KEY: str(state_partitions(spark)),
        },
    ):
        return writer.option("checkpointLocation", f"{folder}/checkpoint").start()
