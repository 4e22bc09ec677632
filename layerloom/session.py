"""Spark session configuration and helpers for distributing code and networks to executors."""

from __future__ import annotations

import io
import os
import weakref
import zipfile
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

from layerloom.network import Network
from layerloom.sources.folders import is_local, work_folder, write_bytes

# Maximum number of weights per broadcast: 128 MiB of doubles.
MAX_SHARED_PARAMETERS = 2**24

# Spark's defaults assume narrow rows. An image takes 6 KB in memory but only about 150 bytes in Parquet,
# so batches must be smaller, and even a file of a few megabytes is worth splitting.
RECOMMENDED_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Only takes effect at Spark startup. Capturing each expression's call site slows down query construction.
_START_SETTINGS = {"spark.python.sql.dataFrameDebugging.enabled": "false"}

# A loopback TCP connection to a Python worker can stall when buffers fill in both directions; a Unix socket does not.
# Cluster managers may use directories that exceed the socket path limit, so on clusters this is left to spark-submit.
_LOCAL_SETTINGS = (
    {"spark.python.unix.domain.socket.enabled": "true"} if os.name == "posix" else {}
)

_PACKAGE = Path(__file__).parent
_contexts_with_package: weakref.WeakSet = weakref.WeakSet()


def build_session(
    name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If ``master`` is omitted, ``spark-submit`` sets it."""
    local_mode = (
        is_local(master) if master else "PYSPARK_GATEWAY_PORT" not in os.environ
    )
    defaults = _START_SETTINGS | (_LOCAL_SETTINGS if local_mode else {})
    builder = SparkSession.builder.appName(name).config(
        map={**defaults, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return apply_default_settings(builder.getOrCreate())


def unset(spark: SparkSession, settings: Mapping[str, str]) -> dict[str, str]:
    """Return the entries of ``settings`` that neither the cluster nor the user has configured."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


def apply_default_settings(spark: SparkSession) -> SparkSession:
    """Apply the recommended settings without overriding any that are already set."""
    for key, value in unset(spark, RECOMMENDED_SETTINGS).items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application.

    If the package was imported from an archive, it has already been distributed through ``--py-files``.
    The ``*_sql.py`` modules are excluded because no task needs them.
    """
    sc = spark.sparkContext
    if sc in _contexts_with_package or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(
            set(_PACKAGE.rglob("*.py")) - set(_PACKAGE.rglob("*_sql.py"))
        ):
            archive.writestr(
                source.relative_to(_PACKAGE.parent).as_posix(), source.read_bytes()
            )
    path = f"{work_folder(spark, 'package')}.zip"
    write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)
    _contexts_with_package.add(sc)


def broadcast_networks(spark: SparkSession, networks: Sequence[Network]) -> Broadcast:
    """Broadcast a list of networks. Raise ``ValueError`` if their total weight count exceeds the limit."""
    weight_count = sum(network.weights.size for network in networks)
    if weight_count > MAX_SHARED_PARAMETERS:
        raise ValueError(
            f"{weight_count} weights are too many to broadcast; the limit is {MAX_SHARED_PARAMETERS}"
        )
    ship_package(spark)
    return spark.sparkContext.broadcast(list(networks))
