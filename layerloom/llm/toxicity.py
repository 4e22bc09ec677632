"""Toxic span detection and document-level toxicity scoring with a conditional random field (CRF).

The CRF is trained on token labels. When only document labels are available, ``label_tokens`` derives
weak token labels from the words and stems that occur almost exclusively in toxic documents. The model
is trained on a bounded sample; scoring processes every text in full and requires no shuffle.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    broadcast,
    col,
    concat,
    count_distinct,
    count_if,
    desc,
    explode,
    length,
    lit,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from layerloom.llm import frames
from layerloom.llm.arrays import buffer_batches
from layerloom.llm.crf import STEM_LENGTHS, Tagger, TokenBatch

# Training limits: documents per label, marker words, and passages per kind.
MAX_DOCUMENTS = 20_000
MAX_MARKERS = 50_000
MAX_PASSAGES = 8_000

THRESHOLD = 0.5

# Longer words are split into several tokens, which bounds the size of a feature.
_TOKEN = re.compile(r"\w{1,64}")
_CONTEXT_TOKENS = 2
_BACKGROUND_STRIDE = 64
_MARKER_PRECISION = 0.97
_MIN_PRECISION = 0.8
_ODDS_PER_DOCUMENT = 5

_PASSAGE_SCHEMA = pa.schema(
    {"tokens": pa.list_(pa.string()), "tags": pa.list_(pa.bool_()), "kind": pa.string()}
)
_SPAN_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "probability": pa.float64()}
)
_SCORE_RESULT_TYPE = pa.struct({"score": pa.float64(), "spans": pa.list_(_SPAN_TYPE)})


def score_toxicity(
    docs: DataFrame, tagger: Tagger, text_col: str = "text"
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and the toxic ``spans`` to every row of ``docs``.

    The score is ``1 - product(1 - p ** 4)`` over the token marginals ``p``: one high-confidence token or a few likely
    ones make a text toxic, but one uncertain token or length alone does not. A span is a run of tokens with marginals
    of at least 0.5, reported as its start and end offsets in code points and its highest marginal.

    Null and empty texts, and texts without tokens, score 0. The score depends only on the text, so null ids and
    duplicate rows have no effect. Existing columns with the output names are replaced. Empty input gives empty output.
    """
    scored_df = frames.wrapped(docs, verdict=_toxicity_column(docs, tagger, text_col))
    return frames.unwrap_columns(
        scored_df, {"score": col("verdict.score"), "spans": col("verdict.spans")}
    )


def drop_toxic(docs: DataFrame, tagger: Tagger, text_col: str = "text") -> DataFrame:
    """Return the rows that ``score_toxicity`` scores below 0.5, unchanged."""
    return docs.filter(_toxicity_column(docs, tagger, text_col)["score"] < THRESHOLD)


def fit_tagger(passages: DataFrame, max_passages: int = MAX_PASSAGES) -> Tagger:
    """Fit a tagger on ``tokens`` and their boolean ``tags``, sampling at most ``max_passages`` rows per ``kind``.

    ``kind`` should have low cardinality. Rows with nulls or mismatched token and tag counts are dropped.
    """
    no_nulls = F.size("tokens") == F.size(array_compact("tokens")), F.size(
        "tags"
    ) == F.size(array_compact("tags"))
    is_valid = (
        no_nulls[0]
        & no_nulls[1]
        & (F.size("tokens") == F.size("tags"))
        & col("kind").isNotNull()
    )
    passages = frames.materialize(
        passages.filter(is_valid).select("tokens", "tags", "kind"), "passages"
    )
    sample = _stratified_sample(passages, "kind", max_passages, "tokens").toArrow()
    tags = sample["tags"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return Tagger.fit(TokenBatch.of(sample["tokens"].combine_chunks()), tags)


def label_tokens(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = MAX_DOCUMENTS,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> DataFrame:
    """Build passages for ``fit_tagger`` from at most ``max_documents`` documents per label: toxic (1) and clean (0).

    There are three kinds: context around a marker in a toxic document, context around a word in a clean document
    that shares a marker's prefix, and plain clean text. Other labels, null ids and ids without a document are
    ignored; an id with both labels is treated as toxic.
    """
    doc_labels = (
        labels.filter(col(label_col).isin(0, 1))
        .groupBy(id_col)
        .agg((F.max(label_col) == 1).alias("toxic"))
    )
    doc_labels = frames.materialize(
        doc_labels.join(docs.select(id_col).distinct(), id_col, "left_semi"),
        "known-labels",
    )
    sampled_labels = broadcast(
        _stratified_sample(doc_labels, "toxic", max_documents, id_col)
    )
    texts = frames.prepare_for_udfs(docs).select(
        id_col, frames.sanitize_text(text_col).alias("text")
    )
    sample = frames.materialize(
        texts.join(sampled_labels, id_col).select("text", "toxic"), "labelled-texts"
    )
    markers = find_markers(sample)

    def extract_passage_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        prefixes = {marker.rstrip("*")[: STEM_LENGTHS[0]] for marker in markers}
        for batch in buffer_batches(batches):
            rows = [
                passage
                for row in batch.to_pylist()
                for passage in _extract_passages(markers, prefixes, **row)
            ]
            yield pa.RecordBatch.from_pylist(rows, _PASSAGE_SCHEMA)

    return sample.mapInArrow(
        extract_passage_batches, from_arrow_schema(_PASSAGE_SCHEMA)
    )


def find_markers(labelled_df: DataFrame) -> frozenset[str]:
    """Return the words and stems (suffixed with ``*``) in ``text`` that predict the ``toxic`` label.

    Candidates are selected by a likelihood-ratio test that compares a nearly always toxic word with a neutral
    one. The threshold grows with the sample size, since more candidates are tested. Toxic occurrences are
    deduplicated by their neighbouring words; otherwise every word of a duplicated document would become a marker.
    """
    doc_count, toxic_count = labelled_df.agg(F.count("*"), count_if("toxic")).first()
    if toxic_count in (0, doc_count):
        return frozenset()
    toxic_rate = toxic_count / doc_count
    word_counts = (
        labelled_df.mapInArrow(
            _collect_word_stats, "word string, context long, clean long"
        )
        .groupBy("word")
        .agg(count_distinct("context").alias("toxic"), F.sum("clean").alias("clean"))
    )
    stems = [
        when(length("word") >= n, concat(substring("word", 1, n), lit("*")))
        for n in STEM_LENGTHS
    ]
    candidates = word_counts.select(
        explode(array_compact(array("word", *stems))).alias("cue"), "toxic", "clean"
    )
    toxic_llr = math.log(_MARKER_PRECISION / toxic_rate)
    clean_llr = math.log((1 - _MARKER_PRECISION) / (1 - toxic_rate))
    markers = (
        candidates.groupBy("cue")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .withColumn("evidence", col("toxic") * toxic_llr + col("clean") * clean_llr)
        .filter(col("evidence") > math.log(_ODDS_PER_DOCUMENT * doc_count))
        .filter(col("toxic") >= _MIN_PRECISION * (col("toxic") + col("clean")))
    )
    return frozenset(
        row.cue
        for row in markers.orderBy(desc("evidence"), "cue").limit(MAX_MARKERS).collect()
    )


def score_texts(texts: list[str], tagger: Tagger) -> list[tuple[float, list[tuple]]]:
    """Return the toxicity score and toxic spans of each text."""
    tokens = TokenBatch.of(pa.array(map(_TOKEN.findall, texts), pa.list_(pa.string())))
    probs_per_text = np.split(tagger.probabilities(tokens), tokens.bounds[1:-1])
    return [
        (_document_score(probs), _extract_spans(text, probs))
        for text, probs in zip(texts, probs_per_text)
    ]


def _toxicity_column(docs: DataFrame, tagger: Tagger, text_col: str) -> Column:
    tagger_bc = frames.prepare_for_udfs(docs).sparkSession.sparkContext.broadcast(
        tagger
    )

    @arrow_udf(from_arrow_type(_SCORE_RESULT_TYPE))
    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            score_texts(texts.to_pylist(), tagger_bc.value), _SCORE_RESULT_TYPE
        )

    return score_batch(frames.sanitize_text(text_col))


def _document_score(probs: np.ndarray) -> float:
    with np.errstate(divide="ignore"):
        return abs(math.expm1(np.log1p(-np.square(np.square(probs))).sum()))


def _extract_spans(text: str, probs: np.ndarray) -> list[tuple[int, int, float]]:
    if probs.max(initial=0) < THRESHOLD:
        return []
    tokens = list(_TOKEN.finditer(text))
    runs = np.flatnonzero(
        np.diff(probs >= THRESHOLD, prepend=False, append=False)
    ).reshape(-1, 2)
    return [
        (tokens[start].start(), tokens[stop - 1].end(), probs[start:stop].max())
        for start, stop in runs
    ]


def _stratified_sample(
    df: DataFrame, stratum_col: str, max_rows: int, key_col: str
) -> DataFrame:
    sizes = sorted(df.groupBy(stratum_col).count().collect())
    samples = [
        frames.bounded_sample(
            df.filter(col(stratum_col) == value), size, max_rows, key_col
        )
        for value, size in sizes
    ]
    return reduce(DataFrame.union, samples, df.limit(0))


def _collect_word_stats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield, per batch, each word's clean document frequency and a hash of its neighbours in each toxic document."""
    schema = pa.struct(
        {"word": pa.string(), "context": pa.int64(), "clean": pa.int64()}
    )
    for batch in buffer_batches(batches):
        clean_counts, contexts = Counter(), set()
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            words = _TOKEN.findall(text.lower())
            if toxic:
                contexts.update(
                    dict(zip(words, zip(["", *words], [*words[1:], ""]))).items()
                )
            else:
                clean_counts.update(set(words))
        rows = [
            (word, crc32(" ".join(neighbours).encode()), 0)
            for word, neighbours in contexts
        ]
        rows += [(word, None, count) for word, count in clean_counts.items()]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, schema))


def _extract_passages(
    markers: frozenset[str], prefixes: set[str], text: str, toxic: bool
) -> Iterator[dict]:
    words = _TOKEN.findall(text.lower())
    matches = {word for word in set(words) if word[: STEM_LENGTHS[0]] in prefixes}
    if toxic:
        matches = {
            word
            for word in matches
            if markers & {word, *(f"{word[:n]}*" for n in STEM_LENGTHS)}
        }
    kind_by_pos = (
        {}
        if toxic
        else dict.fromkeys(range(0, len(words), _BACKGROUND_STRIDE), "plain")
    )
    if matches:
        kind_by_pos |= {
            pos: "toxic" if toxic else "look-alike"
            for pos, word in enumerate(words)
            if word in matches
        }
    for pos, kind in kind_by_pos.items():
        tokens = words[max(pos - _CONTEXT_TOKENS, 0) : pos + _CONTEXT_TOKENS + 1]
        yield {
            "tokens": tokens,
            "tags": [toxic and token in matches for token in tokens],
            "kind": kind,
        }
