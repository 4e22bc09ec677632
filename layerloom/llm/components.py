"""Connected components via union-find: distributed using only DataFrame operations, or within a task using NumPy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from layerloom.llm.frames import skew_safe_join, materialize

_EDGES_PER_TASK = 1_000_000


def find_roots(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, where the root is the smallest node in its component.

    ``edges`` has two node columns. Edge direction, duplicates, self-loops and edges with a null are ignored.

    The forest is a table of edges from larger to smaller nodes, in which a node's parent is its smallest
    neighbour. Each iteration hooks together the parents of both endpoints of each non-parent edge and points
    every node at its grandparent, halving path lengths. The table never grows and is materialized each iteration.
    """
    forest = materialize(
        _canonicalize_edges(
            edges.toDF("one", "other").dropna().withColumn("moved", lit(True))
        ),
        "forest",
    )
    while True:
        num_edges, changed = forest.agg(count("*"), bool_or("moved")).first()
        if not changed:
            return forest.select(col("high").alias("node"), col("low").alias("root"))
        forest = materialize(
            _hook_and_shortcut(forest).coalesce(1 + num_edges // _EDGES_PER_TASK),
            "forest",
        )


def with_root(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    """Add the ``root`` of each row's node. A node missing from ``roots`` is its own root."""
    joined = skew_safe_join(df, roots.toDF(node_col, "root"), [node_col], "left")
    return joined.withColumn("root", coalesce("root", node_col))


def with_component_min(df: DataFrame, order: str) -> DataFrame:
    """Add a ``first`` column with the minimum of ``order`` over the rows with the same ``root``."""
    return skew_safe_join(
        df, df.groupBy("root").agg(F.min(order).alias("first")), ["root"]
    )


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return each local node's updated root after adding the edges ``(src[i], dst[i])``."""
    roots = roots.copy()
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _hook_and_shortcut(forest: DataFrame) -> DataFrame:
    parents = forest.groupBy("high").agg(F.min("low").alias("parent"))
    edges_with_parents = skew_safe_join(
        skew_safe_join(forest, parents, ["high"]),
        parents.toDF("low", "low_parent"),
        ["low"],
        "left",
    )
    is_parent_edge = col("low") == col("parent")
    return _canonicalize_edges(
        edges_with_parents.select(
            when(is_parent_edge, col("high")).otherwise(col("parent")).alias("one"),
            coalesce("low_parent", "low").alias("other"),
            (~is_parent_edge | col("low_parent").isNotNull()).alias("moved"),
        )
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(col("one") != col("other"))
        .groupBy(
            greatest("one", "other").alias("high"), least("one", "other").alias("low")
        )
        .agg(bool_or("moved").alias("moved"))
    )
