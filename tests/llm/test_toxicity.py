"""Tests for toxicity tagging and filtering. The toxic terms are synthetic."""

from collections import Counter
from itertools import pairwise, product
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from layerloom.llm import queries, toxicity
from layerloom.llm.crf import Tagger, TokenBatch, marginals
from tests.llm.corpora import (
    make_dataframe,
    preserves_extra_columns,
    make_edge_case_documents,
    make_random_text,
)


@pytest.mark.parametrize("lengths", [[1], [2], [7], [3, 1, 4]])
def test_marginals_match_brute_force(lengths):
    scores = np.random.default_rng(1).normal(0, 3, sum(lengths))
    exit_weight = -0.7
    stay_weight = 1.9
    expected = []
    for sequence_scores in np.split(scores, np.cumsum(lengths)[:-1]):
        tag_sequences = list(product([0, 1], repeat=len(sequence_scores)))
        transitions = [list(pairwise((0, *tags))) for tags in tag_sequences]
        counts = np.array(
            [
                [(step[1], step == (1, 0), step == (1, 1)) for step in path]
                for path in transitions
            ],
            float,
        )
        weights = np.exp(
            counts[..., 0] @ sequence_scores
            + counts[..., 1:].sum(axis=1) @ [exit_weight, stay_weight]
        )
        expected.append(np.tensordot(weights / weights.sum(), counts, 1))
    is_start = np.concatenate([np.arange(length) == 0 for length in lengths])
    assert np.transpose(
        marginals(scores, is_start, exit_weight, stay_weight, True)
    ) == pytest.approx(np.vstack(expected))


def test_marginals_are_stable_for_long_sequences_with_extreme_scores():
    scores = np.repeat([1e9, -1e9, 1e9], 100_000)
    assert (
        marginals(scores, np.arange(len(scores)) == 0, -3.0, 3.0)[0].round().tolist()
        == (scores > 0).tolist()
    )


def test_tagger_learns_context_dependent_spans():
    phrases = {
        "you rotten turnip": [0, 1, 1],
        "a boiled turnip": [0, 0, 0],
        "the rotten log": [0, 0, 0],
    }
    passages = [
        [make_random_text(i, 1), *phrase.split(), make_random_text(i + 40, 1)]
        for i in range(40)
        for phrase in phrases
    ]
    tags = np.array(
        [[0, *phrase_tags, 0] for phrase_tags in phrases.values()] * 40, bool
    )
    tagger = Tagger.fit(TokenBatch.of(pa.array(passages)), tags.ravel())
    texts = ["😀 Oh, you ROTTEN turnip! Go", "the rotten log, a boiled turnip"]
    (score, spans), clean_result = toxicity.score_texts(texts, tagger)
    assert score > 0.9 and [span[:2] for span in spans] == [(10, 23)]
    assert clean_result[0] < 0.2 and clean_result[1] == []


def test_learns_from_document_labels_without_false_positives_from_duplicates(spark):
    toxic = [
        (i, f"{make_random_text(i, 30)} Grobnik, {make_random_text(i + 1000, 30)}")
        for i in range(1, 31)
    ]
    duplicates = [(i, f"daisy {toxic[0][1]}") for i in range(31, 61)]
    clean = [(i, make_random_text(i, 60)) for i in range(61, 260)]
    unseen = [
        (300, f"{make_random_text(300, 20_000)} grobnik"),
        (301, "a daisy in a field"),
    ]
    docs_df = make_dataframe(
        spark, toxic + duplicates + clean + unseen + make_edge_case_documents()
    )
    labels = [(i, int(i <= 60)) for i in range(1, 260)] + [
        (None, 1),
        (61, None),
        (62, 7),
        (777, 1),
        (9000, 1),
    ]
    tagger = toxicity.fit_tagger(
        toxicity.label_tokens(
            docs_df, spark.createDataFrame(labels, "doc_id long, toxic int")
        )
    )

    rows = toxicity.score_toxicity(docs_df, tagger).collect()
    assert {row.doc_id for row in rows if row.score >= 0.5} == {*range(1, 61), 300}
    assert {
        row.text[span.start : span.end].lower() for row in rows for span in row.spans
    } == {"grobnik"}
    assert {row.score for row in rows if not (row.text or "").strip()} == {
        0
    } and preserves_extra_columns(rows, ["score"])
    retained_rows = toxicity.drop_toxic(docs_df, tagger).collect()
    assert Counter(row[:2] for row in retained_rows) == Counter(
        clean + unseen[1:] + make_edge_case_documents()
    )


def test_held_out_documents_are_scored_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    held_out_labels = {
        row["doc_id"]: row["toxic"]
        for row in labels
        if crc32(str(row["doc_id"]).encode()) % 5 == 0
    }
    flipped_labels = [
        {**row, "toxic": row["toxic"] ^ (row["doc_id"] in held_out_labels)}
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")

    rows = sorted(queries.toxicity_scores(spark, sample_dir).collect())
    assert rows == sorted(queries.toxicity_scores(spark, str(tmp_path)).collect())
    confusion = Counter(
        (held_out_labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in held_out_labels
    )
    assert confusion.total() == len(held_out_labels)
    assert (
        confusion[1, 1] >= 4 * confusion[1, 0]
        and confusion[0, 0] >= 30 * confusion[0, 1]
    )


def test_tagger_trained_on_empty_input_flags_nothing(spark):
    empty_df = make_dataframe(spark, [])
    tagger = toxicity.fit_tagger(
        toxicity.label_tokens(
            empty_df, spark.createDataFrame([], "doc_id long, toxic int")
        )
    )
    assert toxicity.score_toxicity(empty_df, tagger).collect() == []
    assert toxicity.score_texts(["any text"], tagger)[0][
        0
    ] < 1e-9 and toxicity.score_texts([""], tagger) == [(0, [])]
