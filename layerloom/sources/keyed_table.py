"""A Parquet table with one row per key and atomic upserts."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from layerloom.operators.joins import latest_per_key
from layerloom.sources.folders import VersionStore, exists, size_in_bytes

_REWRITE_BYTES = 16 * 2**20
_MAX_PENDING_LOADS = 100


class KeyedTable:
    """A table that keeps the latest row for each key, as ordered by ``newest_by``.

    Upserts are idempotent and order-independent, and a partial write is never visible.
    A small table is rewritten on every upsert (copy-on-write). A large one stores each upsert as a change set
    (merge-on-read) and is compacted only when the change sets reach the snapshot's size or become too numerous.

    Versions before the latest snapshot are no longer read. With ``keep_snapshots``, this instance deletes the
    versions it wrote once that many newer snapshots exist; readers must finish before then.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        keys: Sequence[str],
        newest_by: Sequence[str],
        rewrite_bytes: int = _REWRITE_BYTES,
        keep_snapshots: int | None = None,
    ):
        if keep_snapshots is not None and keep_snapshots < 1:
            raise ValueError("at least one snapshot must be kept")
        self.keys = list(keys)
        self._spark = spark
        self._versions = VersionStore(spark, path)
        self._schema = schema
        self._newest_by = newest_by
        self._rewrite_bytes = rewrite_bytes
        self._keep_snapshots = keep_snapshots

    def read(self) -> DataFrame:
        """Return the current rows. Later upserts do not affect the returned DataFrame unless its version expires."""
        paths = self._current_folders()
        df = self._read_folders(paths)
        return df if len(paths) <= 1 else self._winners(df)

    def upsert(self, updates_df: DataFrame) -> None:
        current_paths = self._current_folders()
        existing_df = self._read_folders(current_paths)
        updates_df = updates_df.select(*existing_df.columns)
        with self._versions.writing() as path:
            if self._rewrite_is_due(current_paths):
                self._winners(updates_df.unionByName(existing_df)).write.parquet(
                    f"{path}/snapshot"
                )
            else:
                self._winners(updates_df).write.parquet(f"{path}/changes")
        if self._keep_snapshots:
            self._expire()

    def _expire(self) -> None:
        versions = self._versions.newest_first()
        snapshot_numbers = (
            number
            for number, path in versions
            if exists(self._spark, f"{path}/snapshot")
        )
        self._versions.expire_before(
            next(islice(snapshot_numbers, self._keep_snapshots - 1, None), 0)
        )

    def _current_folders(self) -> list[str]:
        """Return the paths of the change sets since the latest snapshot, newest first, followed by that snapshot."""
        change_paths = []
        for _, path in self._versions.newest_first():
            if exists(self._spark, f"{path}/snapshot"):
                return [*change_paths, f"{path}/snapshot"]
            change_paths.append(f"{path}/changes")
        return change_paths

    def _rewrite_is_due(self, paths: list[str]) -> bool:
        if not paths or len(paths) > _MAX_PENDING_LOADS:
            return True
        *change_sizes, snapshot_size = (
            size_in_bytes(self._spark, path) for path in paths
        )
        return snapshot_size <= max(self._rewrite_bytes, sum(change_sizes))

    def _read_folders(self, paths: list[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _winners(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.keys, self._newest_by)
