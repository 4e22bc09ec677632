"""Pseudonymize PII with keyed surrogates that preserve type, gender, script and format.

Each entity maps to one surrogate across the corpus, regardless of formatting. Surrogates are unique and never
collide with a real entity in the corpus. Entities are identified only by HMAC digests, so the staging tables
contain no PII, and without the key a surrogate reveals only the form of the original value.
"""

from __future__ import annotations

import hmac
from collections.abc import Iterator, Mapping
from functools import reduce
from random import Random

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    every,
    explode,
    inline_outer,
    isnotnull,
    lit,
    min_by,
    sequence,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from layerloom.batches import to_struct
from layerloom.llm import frames
from layerloom.llm.arrays import buffer_batches
from layerloom.llm.person_names import GIVEN_NAMES
from layerloom.llm.pii_entities import (
    build_pii_prefilter,
    find_mentions,
    make_surrogate,
    match_formatting,
)

# Most entities get their first candidate. The rest retry with larger batches of candidates.
_ATTEMPT_RANGES_BY_ROUND = [
    (0, 0),
    (1, 7),
    *((first, first + 15) for first in range(8, 256, 16)),
]

_ENTITY_KEYS = ["kind", "digest", "form"]
_MENTION_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "kind": pa.string(),
        "digest": pa.binary(),
        "form": pa.string(),
    }
)
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
_REWRITE_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "surrogates": pa.list_(_SPAN_TYPE)}
)


def replace_personal_data(
    docs: DataFrame,
    key: bytes,
    *,
    given_names: Mapping[str, str] = GIVEN_NAMES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Replace PII in each text and add ``surrogates`` (kinds and new spans), preserving all rows and columns.

    Detects names, email and IP addresses, phone, card, bank account and social security numbers, and
    secrets. ``given_names`` maps the names to detect to "f" or "m". Span offsets are in code points.

    Text without PII, including null or empty text, passes through unchanged with no surrogates. Long texts
    are scanned in full. Null ids and duplicate rows get no special handling, an existing ``surrogates``
    column is overwritten, and empty input produces empty output.
    """
    if not key:
        raise ValueError("the key must not be empty")
    mentions = frames.materialize(
        _extract_mentions(
            frames.prepare_for_udfs(docs), key, given_names, id_col, text_col
        ),
        "mentions",
    )
    edits = (
        frames.skew_safe_join(mentions, assign_surrogates(mentions, key), _ENTITY_KEYS)
        .groupBy("doc")
        .agg(
            sort_array(collect_set(struct("start", "end", "kind", "surrogate"))).alias(
                "edits"
            )
        )
    )
    # Documents that do not match the prefilter have no edits, so they bypass the join and its shuffle.
    may_have_pii = _matches_prefilter(text_col, given_names)
    rows = frames.wrapped(
        docs.filter(may_have_pii), doc=frames.document_key(id_col, text_col)
    ).join(edits, "doc", "left")
    clean_rows = frames.wrapped(
        docs.filter(~may_have_pii),
        new=struct(lit(None), array()).cast(from_arrow_type(_REWRITE_RESULT_TYPE)),
    )
    # Only send texts that have edits to the Python workers.
    text_to_edit = when(
        col("edits").isNotNull(), frames.sanitize_text(f"row.{text_col}")
    )
    rewrite_udf = arrow_udf(_rewrite_batches, from_arrow_type(_REWRITE_RESULT_TYPE))
    rows = rows.select(
        "row", rewrite_udf(text_to_edit, coalesce("edits", array())).alias("new")
    ).unionByName(clean_rows)
    text = coalesce("new.text", f"row.{text_col}")
    return frames.unwrap_columns(
        rows, {text_col: text, "surrogates": col("new.surrogates")}
    )


def assign_surrogates(mentions: DataFrame, key: bytes) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct ``(kind, digest, form)``.

    Candidates are generated in rounds and rejected if they match a real entity or an already assigned value.
    Collisions between candidates are resolved by earliest attempt, then smallest digest.
    """

    @arrow_udf("surrogate string, claim binary")
    def generate_candidates(
        kinds: pa.Array, digests: pa.Array, forms: pa.Array, attempts: pa.Array
    ) -> pa.Array:
        values, value_digests = [], []
        for kind, digest, form, attempt in zip(
            *(column.to_pylist() for column in (kinds, digests, forms, attempts))
        ):
            values.append(
                make_surrogate(
                    kind,
                    form,
                    Random(_entity_digest(key, digest.hex(), f"{form}:{attempt}")),
                    attempt,
                )
            )
            value_digests.append(_entity_digest(key, kind, values[-1]))
        return to_struct(
            surrogate=pa.array(values, pa.string()),
            claim=pa.array(value_digests, pa.binary()),
        )

    unassigned = mentions.select(*_ENTITY_KEYS).distinct()
    used_digests = mentions.select(col("digest").alias("claim"))
    round_results = []
    for first, last in _ATTEMPT_RANGES_BY_ROUND:
        attempts = unassigned.withColumn(
            "attempt", explode(sequence(lit(first), lit(last)))
        )
        candidates = attempts.withColumn(
            "made", generate_candidates(*_ENTITY_KEYS, "attempt")
        ).select(
            "made.claim",
            struct("attempt", *_ENTITY_KEYS, "made.surrogate").alias("bid"),
        )
        assigned = (
            candidates.unionByName(used_digests, allowMissingColumns=True)
            .groupBy("claim")
            .agg(F.min("bid").alias("bid"), every(isnotnull("bid")).alias("free"))
            .filter("free")
            .select("claim", "bid.*")
            .groupBy(*_ENTITY_KEYS)
            .agg(
                min_by("surrogate", "attempt").alias("surrogate"),
                min_by("claim", "attempt").alias("claim"),
            )
        )
        round_results.append(assigned := frames.materialize(assigned, "surrogates"))
        unassigned = frames.materialize(
            unassigned.join(assigned, _ENTITY_KEYS, "left_anti"), "waiting-entities"
        )
        if unassigned.isEmpty():
            return reduce(DataFrame.union, round_results).drop("claim")
        used_digests = used_digests.union(assigned.select("claim"))
    raise RuntimeError(
        f"the corpus leaves too few unused values of the kind {unassigned.first().kind}"
    )


def _entity_digest(key: bytes, kind: str, value: str) -> bytes:
    return hmac.digest(key, f"{kind}:{value}".encode(), "sha256")[:16]


def _matches_prefilter(text_col: str, given_names: Mapping[str, str]) -> Column:
    pattern = build_pii_prefilter(given_names)

    # Arrow matches all alternatives in one step per byte. Spark's rlike tries each in turn and is many times slower.
    @arrow_udf("boolean")
    def matches_pattern(texts: pa.Array) -> pa.Array:
        return pc.match_substring_regex(texts, pattern)

    return matches_pattern(frames.sanitize_text(text_col))


def _extract_mentions(
    docs: DataFrame,
    key: bytes,
    given_names: Mapping[str, str],
    id_col: str,
    text_col: str,
) -> DataFrame:
    pattern = build_pii_prefilter(given_names)

    def find_hashed_mentions(text: str) -> list[tuple]:
        mentions = find_mentions(text, given_names)
        return [
            (start, end, kind, _entity_digest(key, kind, value), form)
            for start, end, kind, value, form in mentions
        ]

    @arrow_udf(from_arrow_type(pa.list_(_MENTION_TYPE)))
    def detect_pii(texts: pa.Array) -> pa.Array:
        texts_with_flags = zip(
            texts, pc.match_substring_regex(texts, pattern).to_pylist()
        )
        return pa.array(
            [
                find_hashed_mentions(text.as_py()) if may_have_pii else []
                for text, may_have_pii in texts_with_flags
            ],
            pa.list_(_MENTION_TYPE),
        )

    mentions = detect_pii(frames.sanitize_text(text_col)).alias("found")
    doc_mentions = docs.select(
        frames.document_key(id_col, text_col).alias("doc"), mentions
    )
    # With inline instead of inline_outer, Spark would add a filter on the array size and scan every text twice.
    return doc_mentions.select("doc", inline_outer("found")).dropna(subset="kind")


def _rewrite_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    rewritten = (
        map(_apply_edits, texts.to_pylist(), edits.to_pylist())
        for texts, edits in batches
    )
    return buffer_batches(pa.array(batch, _REWRITE_RESULT_TYPE) for batch in rewritten)


def _apply_edits(
    text: str | None, edits: list[dict] | None
) -> tuple[str | None, list[tuple]]:
    if not edits:
        return None, []
    segments, spans, cursor, shift = [], [], 0, 0
    for start, end, kind, surrogate in map(dict.values, edits):
        replacement = match_formatting(text[start:end], kind, surrogate)
        segments += text[cursor:start], replacement
        spans.append((kind, start + shift, start + shift + len(replacement)))
        cursor = end
        shift = shift + len(replacement) - (end - start)
    return "".join([*segments, text[cursor:]]), spans
