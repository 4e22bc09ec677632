from collections import Counter
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from layerloom.llm import queries
from layerloom.llm.quality import LabelModel, assess_quality
from tests.llm.corpora import make_dataframe, make_edge_case_documents, split_words

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def count_base_rows(rows):
    return Counter(tuple(row[name] for name in BASE_COLUMNS) for row in rows)


def test_counts_match_reference_for_edge_case_and_repetitive_texts(spark, natively):
    rng = Random(1)
    fragments = ["a ", "b ", "a ", "b ", "<😀> ", "\n", "\r\n"]
    docs = [
        (size, "".join(rng.choices(fragments, k=size))) for size in range(80)
    ] + make_edge_case_documents()
    docs += [(100 + size, "x " * size) for size in range(4, 8)]
    rows = natively(assess_quality(make_dataframe(spark, docs)).documents)
    assert count_base_rows(rows) == Counter(reference_counts(*doc) for doc in docs)
    assert all(row.kept == (row.quality >= 0.5 and not row.base_failed) for row in rows)


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(1)
    sensitivity = np.array([0.95, 0.9, 0.55, 0.8, 0.99])
    specificity = np.array([0.9, 0.7, 0.55, 0.85, 0.6])
    is_good = rng.random((50_000, 1)) < 0.75
    is_correct = rng.random((50_000, 5)) < np.where(is_good, sensitivity, specificity)
    votes = np.where(is_correct == is_good, 1, -1) * (
        rng.random(is_correct.shape) < 0.8
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert np.hstack(model) == pytest.approx(
        [0.75, *sensitivity, *specificity], abs=0.02
    )


def test_posterior_agrees_with_unseen_labels(spark, sample_dir):
    rows = queries.quality_verdicts(spark, sample_dir).collect()
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    assert count_base_rows(rows) == Counter(
        reference_counts(doc["doc_id"], doc["text"]) for doc in docs
    )
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }
    confusion = Counter(
        (true_labels.get(row.doc_id), row.kept) for row in rows if not row.base_failed
    )
    assert (
        confusion[1, True] > 50 * confusion[1, False]
        and confusion[0, False] > 10 * confusion[0, True]
    )


def test_empty_input(spark):
    docs_df, model = assess_quality(make_dataframe(spark, []))
    assert docs_df.collect() == [] and model.good_share == pytest.approx(0.7)
