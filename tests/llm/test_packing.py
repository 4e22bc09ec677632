from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from layerloom.llm.packing import best_fit, pack_documents
from tests.llm.corpora import make_dataframe

TOKEN_COUNT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_tokens": pa.int32(),
        "source": pa.string(),
        "cluster": pa.int64(),
    }
)
BITS = st.sampled_from([0, 1, 2, 4, 2**70])


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(1, 10), BITS, BITS), max_size=40))
def test_best_fit_assigns_each_chunk_to_tightest_conflict_free_bin(chunks):
    bins = []
    for chunk, placement in zip(chunks, best_fit(chunks, 10), strict=True):
        bin_loads = [sum(packed[0] for packed in contents) for contents in bins]
        candidate_bins = [
            bin_id
            for bin_id, contents in enumerate(bins)
            if bin_loads[bin_id] + chunk[0] <= 10
            if not any(
                chunk[key] and packed[key] == chunk[key]
                for packed in contents
                for key in (1, 2)
            )
        ]
        bin_id = max(candidate_bins, key=bin_loads.__getitem__, default=len(bins))
        assert placement == (bin_id, [*bin_loads, 0][bin_id])
        bins += [[]] * (bin_id == len(bins))
        bins[bin_id].append(chunk)


def test_packs_every_token_once_without_conflicts(spark):
    rng = Random(1)
    sources = ["hot"] * 10 + [f"source {i}" for i in range(20)]
    rows = [
        (i, rng.randint(1, 90), rng.choice(sources), i % 3 and i) for i in range(1500)
    ]
    rows += [
        (2000, 10_050, "hot", 0),
        (2001, 200, None, None),
        (None, 7, None, None),
        *[(2002, 30, None, 9)] * 2,
    ]
    empty_docs = [(3000, None, "hot", 0), (3001, 0, None, None), (3002, -4, "", 1)]
    chunks = pack_documents(
        make_dataframe(spark, rows + empty_docs, TOKEN_COUNT_SCHEMA),
        100,
        shard_pieces=600,
    ).collect()

    expected = [
        (row[0], start, min(row[1] - start, 100))
        for row in rows
        for start in range(0, row[1], 100)
    ]
    expected += [(row[0], 0, 0) for row in empty_docs]
    assert Counter(
        (chunk.doc_id, chunk.token_start, chunk.n_tokens) for chunk in chunks
    ) == Counter(expected)
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset or 0):
        sequences[chunk.sequence_id].append(chunk)
    assert {(chunk.doc_id, chunk.offset) for chunk in sequences.pop(None)} == {
        (row[0], None) for row in empty_docs
    }
    for sequence in sequences.values():
        *offsets, total = accumulate((chunk.n_tokens for chunk in sequence), initial=0)
        assert [chunk.offset for chunk in sequence] == offsets and total <= 100
        for keys in (
            [chunk[name] for chunk in sequence if chunk[name] is not None]
            for name in ("source", "cluster")
        ):
            assert len(keys) == len(set(keys))
    assert sum(row[1] for row in rows) > 0.95 * 100 * len(sequences)


def test_conflict_checks_can_be_disabled(spark):
    docs_df = make_dataframe(
        spark, [(i, 25, "only", 1) for i in range(4)], TOKEN_COUNT_SCHEMA
    )
    chunks = pack_documents(docs_df, 100, source_col=None, cluster_col=None).collect()
    assert sorted(
        (chunk.doc_id, chunk.sequence_id, chunk.offset) for chunk in chunks
    ) == [(i, 0, 25 * i) for i in range(4)]


def test_empty_input(spark):
    assert (
        pack_documents(make_dataframe(spark, [], TOKEN_COUNT_SCHEMA), 100).collect()
        == []
    )
