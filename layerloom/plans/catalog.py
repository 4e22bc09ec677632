"""Discover the built-in queries so that the CLI can look them up by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from layerloom.plans import (
    digit_files,
    evaluation,
    gradients,
    inspection,
    models,
    preparation,
    scoring,
    selection,
    sites,
    streams,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = [
    digit_files,
    preparation,
    models,
    scoring,
    gradients,
    evaluation,
    inspection,
    training,
    selection,
    sites,
    streams,
]


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
