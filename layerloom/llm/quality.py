"""Document quality by weak supervision (Dawid and Skene, 1979), in built-in functions alone.

Each rule votes good or bad where its signal is clear and abstains in between. Expectation-maximisation
learns, without labels, how often each rule is right about good and about bad documents. A document is
then judged by its posterior probability of being good, so one unreliable rule cannot condemn it.

The texts are read once. All that the estimation needs of the corpus is how often each pattern of votes
occurs, and there are at most ``3 ** len(rules)`` of those.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    bitwise_not,
    col,
    concat_ws,
    exp,
    expr,
    flatten,
    get,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from layerloom.llm import frames

GOOD, ABSTAIN, BAD = 1, 0, -1
MAX_RULES = 12
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5

# The commonest words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that it with "
    "der die und den von zu das mit ist nicht "
    "de la le et les des en un du une "
    "el que y los del se las por con para"
).split()

_NOT_SPACE = r"[^\x20\x09-\x0D]"
_MAX_ITERATIONS = 200
_CONVERGENCE_TOLERANCE = 1e-9
# Before any evidence, a rule is as if right in 7 of 10 votes on either class, and 7 of 10 documents are good.
_PRIOR_SHARE, _PRIOR_COUNT = 0.7, 10


class Rule(NamedTuple):
    """SQL conditions on the columns of ``text_signals``. A rule abstains where neither holds."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        return when(expr(self.bad), BAD).when(expr(self.good), GOOD).otherwise(ABSTAIN)


RULES = (
    Rule("length", "n_words >= 50", "n_words < 20"),
    Rule(
        "word_length",
        "n_words > 0 and word_chars between 3.5 * n_words and 7.5 * n_words",
        "word_chars not between 3 * n_words and 10 * n_words",
    ),
    Rule("symbols", "50 * n_symbols < n_words", "10 * n_symbols > n_words"),
    Rule(
        "letters", "10 * n_non_letters < word_chars", "5 * n_non_letters > word_chars"
    ),
    Rule(
        "capitals",
        "5 * n_capitals < word_chars",
        "2 * n_capitals > word_chars - n_non_letters",
    ),
    Rule("stop_words", "n_stop_words >= 3", "n_stop_words < 2 and n_words >= 30"),
    Rule(
        "punctuation",
        "4 * n_non_letters < n_words",
        "5 * n_non_letters > 2 * n_words and n_words >= 30",
    ),
    Rule(
        "vocabulary",
        "5 * n_distinct_words > 2 * n_words",
        "n_distinct_words < least(n_words / 5, 500)",
    ),
    Rule(
        "repeated_phrases",
        "20 * n_repeat_words < n_words",
        "5 * n_repeat_words > n_words",
    ),
    Rule(
        "repeated_lines",
        "n_lines >= 3 and n_dup_lines = 0",
        "10 * n_dup_lines > 3 * n_lines",
    ),
)


class LabelModel(NamedTuple):
    """The share of good documents, and how often each rule's votes are right on good and on bad ones."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Expectation-maximisation over rows of votes, each of which stands for ``counts`` documents."""
        says_good = (patterns == GOOD).astype(float)
        says_bad = (patterns == BAD).astype(float)
        model = cls(_PRIOR_SHARE, *np.full((2, patterns.shape[1]), _PRIOR_SHARE))
        for _ in range(_MAX_ITERATIONS):
            prior, for_good, for_bad = model.log_odds()
            good = counts / (
                1 + np.exp(-(prior + says_good @ for_good + says_bad @ for_bad))
            )
            bad, before = counts - good, model
            model = cls(
                _smoothed_rate(good.sum(), counts.sum()),
                _smoothed_rate(good @ says_good, good @ (says_good + says_bad)),
                _smoothed_rate(bad @ says_bad, bad @ (says_good + says_bad)),
            )
            if (
                np.abs(np.hstack(model) - np.hstack(before)).max()
                < _CONVERGENCE_TOLERANCE
            ):
                break
        return model

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Those of a good document before any vote, and what each rule's good and bad vote add to them."""
        share, on_good, on_bad = self
        return (
            np.log(share / (1 - share)),
            np.log(on_good / (1 - on_bad)),
            np.log((1 - on_good) / on_bad),
        )

    def probability(self, votes: Sequence[Column]) -> Column:
        """The posterior probability that a document with these votes is good."""
        prior, for_good, for_bad = self.log_odds()
        total = lit(float(prior))
        for vote, good, bad in zip(votes, for_good.tolist(), for_bad.tolist()):
            total += when(vote == GOOD, good).when(vote == BAD, bad).otherwise(0.0)
        return 1 / (1 + exp(-total))


class QualityAssessment(NamedTuple):
    documents: DataFrame
    model: LabelModel


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityAssessment:
    """The fitted model, and per row its ``text_signals``, ``base_failed``, ``votes``, ``quality`` and ``kept``.

    A text fails the base check if it has under 10 words or over a fifth of them are in repeated windows. Any
    other is kept if ``quality``, its posterior probability, is at least ``min_probability``.

    Null and empty texts have no words and fail. Long ones count in full. Null ids are passed on, repeated rows
    each count, other columns are ignored, and an empty table gives an empty one and the prior as its model.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"from 1 to {MAX_RULES} rules can vote")
    votes = [rule.vote().alias(rule.name) for rule in rules]
    failed = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )
    signals = frames.materialize(
        compute_text_signals(docs, id_col, text_col), "quality-signals"
    )
    voted = signals.withColumns({"base_failed": failed, "votes": struct(*votes)})
    tally = np.array(
        sorted(voted.groupBy("votes").count().select("votes.*", "count").collect()),
        float,
    )
    tally = tally.reshape(-1, len(rules) + 1)
    model = LabelModel.fit(tally[:, :-1], tally[:, -1])
    judged = voted.withColumn(
        "quality", model.probability([col("votes")[rule.name] for rule in rules])
    )
    return QualityAssessment(
        judged.withColumn(
            "kept", ~col("base_failed") & (col("quality") >= min_probability)
        ),
        model,
    )


def compute_text_signals(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per row, its id and the counts that rules can use. Words are parted by ASCII white space.

    Lines count if they hold a word, and ``n_dup_lines`` are those equal to an earlier one. ``n_repeat_words`` lie in
    a window of five words that the text has more than once. ``n_stop_words`` counts different ones.
    """
    texts = docs.select(
        col(id_col).alias("id"), frames.sanitize_text(text_col).alias("text")
    )
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(_NOT_SPACE))
    parts = texts.withColumns(
        {
            "words": regexp_extract_all("text", lit(f"{_NOT_SPACE}+"), 0),
            "lines": lines,
            # Most of a text is lower-case letters and spaces. The other counts need only what is left.
            "marks": regexp_replace("text", r"[\p{Ll}\x20\x09-\x0D]+", ""),
        }
    )
    parts = _with_repeated_window_starts(
        parts.withColumn("hashes", transform("words", lambda word: xxhash64(word)))
    )
    # A repeated window covers the words up to the next one's start. Of the last, which has none, all count.
    covered = transform(
        "starts",
        lambda start, at: least(get("starts", at + 1) - start, lit(WINDOW_WORDS)),
    )

    def marks_without(pattern: str) -> Column:
        return length(regexp_replace("marks", pattern, ""))

    stop_hashes = array(*(xxhash64(lit(word)) for word in STOP_WORDS))
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": marks_without(r"[^#*$%&|<>]+"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": aggregate(
            covered, lit(0), lambda total, words: total + words
        ),
        "n_lines": size("lines"),
        "n_non_letters": marks_without(r"[\p{L}\p{M}]+"),
        "n_capitals": marks_without(r"\P{Lu}+"),
        "n_distinct_words": size(array_distinct("hashes")),
        "n_stop_words": size(array_intersect("hashes", stop_hashes)),
    }
    columns = (count.cast("long").alias(name) for name, count in counts.items())
    return parts.select(col("id").alias(id_col), *columns)


def _with_repeated_window_starts(parts: DataFrame) -> DataFrame:
    """Add the ascending ``starts`` of the windows that occur more than once.

    A window's key is its hash with its start in the low bits. Sorting these numbers brings equal windows
    together, and only neighbours of the same hash are compared word by word.
    """
    low_bits = col("low_bits")

    def key(start: Column) -> Column:
        return (
            xxhash64(F.slice("hashes", start, WINDOW_WORDS)).bitwiseOR(low_bits) - start
        )

    def start_of(at: Column) -> Column:
        return bitwise_not(get("keys", at)).bitwiseAND(low_bits).cast("int")

    def repeats_the_one_before(at: Column) -> Column:
        same_hash = get("keys", at).bitwiseOR(low_bits) == get(
            "keys", at - 1
        ).bitwiseOR(low_bits)
        own, other = (
            F.slice("words", start_of(place), WINDOW_WORDS) for place in (at, at - 1)
        )
        return when(same_hash, own == other)

    windows = size("words") - (WINDOW_WORDS - 1)
    matches = F.filter("numbers", repeats_the_one_before)
    both_starts = transform(matches, lambda at: array(start_of(at - 1), start_of(at)))
    return (
        parts.withColumn(
            "low_bits", expr("shiftleft(1L, length(bin(size(words)))) - 1")
        )
        .withColumn(
            "numbers", when(windows > 0, sequence(lit(1), windows)).otherwise(array())
        )
        .withColumn("keys", sort_array(transform("numbers", key)))
        .withColumn("starts", sort_array(flatten(both_starts)))
    )


def _smoothed_rate(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return (part + _PRIOR_SHARE * _PRIOR_COUNT) / (whole + _PRIOR_COUNT)
