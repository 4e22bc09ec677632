"""Directories on the cluster's shared file system: scratch space, checkpoints and numbered versions.

Every write goes to a new directory. Nothing is deleted except versions expired by the writer that created them.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "spark.layerloom.output.dir"

_LOCAL_MASTER = re.compile(r"local(\[.*\])?")
_VERSION_NAME = re.compile(r"(\d+)-[0-9a-f]+")
_FINISHED = "_FINISHED"


def is_local(master: str) -> bool:
    """Return whether a Spark master URL selects single-process local mode."""
    return bool(_LOCAL_MASTER.fullmatch(master))


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not is_local(sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="layerloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared root without creating it."""
    return f"{shared_root(spark)}/layerloom/{prefix}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, name: str) -> str:
    """Return the path ``name`` under ``spark.layerloom.output.dir``, or a scratch path if that is not set.

    Raises ``FileExistsError`` if the path already exists.
    """
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if root is None:
        return work_folder(spark, name)
    require_paths_absent(spark, path := f"{root.rstrip('/')}/{name}")
    return path


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def require_paths_absent(spark: SparkSession, *paths: str | None) -> None:
    """Fail fast if any of the given output paths already exists."""
    for path in paths:
        if path is not None and exists(spark, path):
            raise FileExistsError(f"output folder {path} already exists")


def size_in_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    require_paths_absent(spark, target)
    file_system, target_path = _resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


class Version(NamedTuple):
    number: int
    path: str


class VersionStore:
    """Numbered, write-once directories under one root.

    A version is committed once its marker file exists. Each write attempt gets its own directory, so a
    partial write is never read and never blocks a retry. Commits need no rename, which makes them
    safe on object stores. A root supports one writer at a time and any number of readers.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: list[Version] = []

    def newest_first(self) -> Iterator[Version]:
        matches = filter(
            None, map(_VERSION_NAME.fullmatch, list_child_names(self.spark, self.root))
        )
        attempts = sorted(
            (Version(int(match[1]), f"{self.root}/{match[0]}") for match in matches),
            reverse=True,
        )
        return (
            attempt
            for attempt in attempts
            if exists(self.spark, f"{attempt.path}/{_FINISHED}")
        )

    def latest(self) -> Version | None:
        return next(self.newest_first(), None)

    def latest_number(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        latest = self.latest()
        return latest.number if latest else 0

    def read_all(self, schema: str) -> DataFrame:
        """Read the Parquet data of all committed versions into one DataFrame."""
        return self.spark.read.schema(schema).parquet(
            *(version.path for version in self.newest_first())
        )

    @contextmanager
    def writing(self, version_number: int | None = None) -> Iterator[str]:
        """Yield the path of a new version, by default the next one, and commit it if the block succeeds."""
        latest_number = self.latest_number()
        version_number = latest_number + 1 if version_number is None else version_number
        if version_number <= latest_number:
            raise ValueError(
                f"version {version_number} does not follow version {latest_number} of {self.root}"
            )
        path = f"{self.root}/{version_number:09d}-{uuid.uuid4().hex[:12]}"
        yield path
        write_bytes(self.spark, f"{path}/{_FINISHED}", b"")
        self._written.append(Version(version_number, path))

    def expire_before(self, version_number: int) -> None:
        """Delete versions older than ``version_number``. Only versions written by this instance are affected."""
        while self._written and self._written[0].number < version_number:
            path = self._written.pop(0).path
            for expired_path in (f"{path}/{_FINISHED}", path):
                file_system, hadoop_path = _resolve_hadoop_path(
                    self.spark, expired_path
                )
                file_system.delete(hadoop_path, True)
