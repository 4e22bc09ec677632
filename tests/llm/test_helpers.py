from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import count

from layerloom.llm import arrays, frames
from layerloom.llm.components import find_roots, union_components
from layerloom.session import overridden
from tests.llm.corpora import find_connected_components


def test_find_roots_handles_chains_stars_and_degenerate_edges(spark):
    edges = [
        *pairwise(Random(1).sample(range(-20, 20), 40)),
        *((150, leaf) for leaf in range(100, 130)),
        (60, 61),
    ]
    degenerate_edges = [(70, 70), (None, 5), (61, 60), (60, 61)]
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    roots = find_roots(
        spark.createDataFrame(edges + degenerate_edges, "a long, b long")
    ).collect()
    assert sorted(roots) == sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_local_union_find_merges_incrementally(edges):
    roots = np.arange(30)
    for batch in (edges[::2], edges[1::2]):
        roots = union_components(roots, *np.array(batch, int).reshape(-1, 2).T)
    components = find_connected_components(range(30), edges)
    assert roots.tolist() == [min(components[node]) for node in range(30)]


def test_skew_safe_join_splits_hot_key_when_joining_own_aggregate(spark, capsys):
    skewed_df = spark.range(0, 30_000, numPartitions=6).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key", "sha(string(id))"
    )
    low_threshold_conf = {
        "spark.sql.shuffle.partitions": "23",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with overridden(spark, low_threshold_conf):
        joined_df = frames.skew_safe_join(
            skewed_df, skewed_df.groupBy("key").agg(count("*")), ["key"]
        )
        assert joined_df.toArrow().num_rows == 30_000
        joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_materialize_writes_to_checkpoint_dir(spark):
    files = frames.materialize(spark.range(3), "trial").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300)))
def test_compress_numbers_round_trip(numbers):
    assert (
        arrays.decompress_numbers(
            arrays.compress_numbers(np.array(numbers, np.uint32))
        ).tolist()
        == numbers
    )


def test_rebatch_by_bytes_preserves_row_order_and_splits_at_size_threshold():
    texts = ["x" * size for size in (0, 0, 50, 500, 1, 2, 90, 3)]
    batches = pa.table({"text": texts}).to_batches(3)
    blocks = [
        block["text"].to_pylist()
        for block in arrays.rebatch_by_bytes(batches, "text", 100)
    ]
    assert blocks == [texts[:4], texts[4:7], texts[7:]]


def test_buffer_batches_fills_buffer_before_yielding_and_drops_nothing(monkeypatch):
    monkeypatch.setattr(arrays, "_GATHERED_BYTES", 24)
    numbers = iter(range(8))
    batches = arrays.buffer_batches(pa.array([number]) for number in numbers)
    assert next(batches).to_pylist() == [0] and next(numbers) == 3
    assert [batch[0].as_py() for batch in batches] == [1, 2, 4, 5, 6, 7]
