"""Replay a stored table into a streaming job one partition at a time, as in a backfill."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from layerloom.session import overridden, unset
from layerloom.sources.folders import exists, move
from layerloom.sources.tables import escape_glob, stream_parquet

# With one open writer per output partition, a task writes rows as they arrive instead of sorting them in memory first.
_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


class TableReplay:
    """Stages all rows of a table unchanged, partitioned by the integer ``delivery``, until ``deliver`` releases them."""

    def __init__(self, table: DataFrame, delivery: Column, path: str):
        self._spark = table.sparkSession
        self._schema = table.schema
        self._path = path
        with overridden(self._spark, unset(self._spark, _WRITE_SETTINGS)):
            table.withColumn("delivery", delivery).write.partitionBy(
                "delivery"
            ).parquet(f"{path}/held")

    def deliver(self, delivery_number: int) -> None:
        staged_path = f"{self._path}/held/delivery={delivery_number}"
        if exists(self._spark, staged_path):
            move(self._spark, staged_path, f"{self._path}/delivered/{delivery_number}")

    def stream(self) -> DataFrame:
        return stream_parquet(
            self._spark, f"{escape_glob(self._path)}/delivered/*", self._schema
        )
