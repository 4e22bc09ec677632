"""Judging URLs by explicit rules and by a tree of path templates per host, in built-in functions alone.

The tree is grown level by level from the counts of distinct paths, so a huge host is a few rows per path
shape. Under each node:

- numbers and identifiers in a segment become ``{n}`` and ``{id}``;
- segments with too few URLs are taken for values of a variable, and become one branch ``*``;
- labelled branches whose share of bad URLs cannot be told from that of their pool become one branch,
  written ``{first|...}``, and their subtrees merge with them.

A template is rejected if the smoothed share of bad ones among its labelled URLs is high enough.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrays_overlap,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    format_string,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    translate,
    try_divide,
    when,
)

from layerloom.llm import frames

ALLOW, BLOCK = "allow", "block"

_IDENTIFIER_PATTERN = r"(?i)\b(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|(?=[0-9]*[a-f])(?=[a-f]*[0-9])[0-9a-f]{8,})\b"
_COUNT_COLUMNS = ("urls", "labelled", "bad")
_RARE_POOL = -1
_POOL_STEPS = 4


class Rule(NamedTuple):
    """A verdict for the paths that start with ``path``, on a lower-case host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


class TreeSettings(NamedTuple):
    """How templates are formed and judged.

    A segment needs ``min_urls`` to be a branch. It joins its pool if its share of bad URLs is within
    ``merge_z`` standard errors of the pool's. Purity is that share after adding ``smoothing`` labels, of which
    ``prior`` are bad. What follows level ``levels - 1`` of a path counts as one segment.
    """

    min_urls: int = 3
    merge_z: float = 1.96
    prior: float = 0.5
    smoothing: float = 2.0
    reject_purity: float = 0.8
    levels: int = 6


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def has_word(text: Column, words: Iterable[str]) -> Column:
    """Whether one of the lower-case words is a whole run of letters in a host or path: a cheap source of labels."""
    return arrays_overlap(split(lower(text), "[^a-z]+"), array(*map(lit, words)))


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    is_bad: Column | None = None,
    settings: TreeSettings = TreeSettings(),
    url_col: str = "url",
) -> DataFrame:
    """Every row and column of ``pages``, with ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.

    The longest rule that fits decides; among equally long ones, one that blocks. Without a rule the template
    does. The tree learns from the rules' verdicts and, elsewhere, from ``is_bad``, which is null for an
    unlabelled page. A template without labels has the prior as its purity.

    A null or malformed URL has an empty host and path and is judged like any other. Long URLs count in full,
    and repeated rows each count. Columns named like the new ones are replaced, and an empty table gives an
    empty one.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}")
    label = (lit(None) if is_bad is None else is_bad).cast("boolean")
    rows = (
        frames.wrapped(
            pages, host=url_host(col(url_col)), path=url_path(col(url_col)), label=label
        )
        .withColumns(
            {"fit": _match_longest_rule(rules), "shape": _normalize_path(col("path"))}
        )
        .withColumn("label", coalesce(col("fit.verdict") == BLOCK, "label"))
    )
    learned = when(col("purity") >= settings.reject_purity, BLOCK).otherwise(ALLOW)
    return frames.unwrap_columns(
        frames.skew_safe_join(
            rows, learn_templates(rows, settings), ["host", "shape"], "left"
        ),
        {
            "host": col("host"),
            "path": col("path"),
            "rule": col("fit.rule"),
            "verdict": coalesce("fit.verdict", learned),
            "template": col("template"),
            "purity": col("purity"),
        },
    )


def learn_templates(urls: DataFrame, settings: TreeSettings) -> DataFrame:
    """The ``template`` and its ``purity`` for each ``host`` and path ``shape`` of rows with a boolean ``label``."""
    counts = (
        count("*").alias("urls"),
        count("label").alias("labelled"),
        count_if("label").alias("bad"),
    )
    paths = urls.groupBy("host", "shape").agg(*counts)
    segments = array_remove(split("shape", "/", settings.levels), "")
    paths = frames.materialize(
        paths.withColumns({"segments": segments, "template": lit("")}), "paths"
    )
    for level in range(paths.agg(F.max(size("segments"))).first()[0] or 0):
        paths = frames.materialize(_extend_templates(paths, level, settings), "paths")
    purity = (col("bad") + settings.prior * settings.smoothing) / (
        col("labelled") + settings.smoothing
    )
    templates = _sum_counts(paths, "host", "template").select(
        "host", "template", purity.alias("purity")
    )
    root_or_template = (
        when(col("template") == "", "/").otherwise(col("template")).alias("template")
    )
    return frames.skew_safe_join(paths, templates, ["host", "template"]).select(
        "host", "shape", root_or_template, "purity"
    )


def _extend_templates(
    paths: DataFrame, level: int, settings: TreeSettings
) -> DataFrame:
    """Extend the template of every path that has a segment at this level by that segment's branch."""
    node = ["host", "template"]
    steps = paths.withColumn("segment", get("segments", level))
    share = try_divide("bad", "labelled")
    pool = when(col("urls") < settings.min_urls, _RARE_POOL).otherwise(
        F.round(share * _POOL_STEPS).cast("int")
    )
    branches = (
        _sum_counts(steps.dropna(subset="segment"), *node, "segment")
        .withColumn("pool", pool)
        .dropna(subset="pool")
    )
    pools = branches.groupBy(*node, "pool").agg(
        try_divide(F.sum("bad"), F.sum("labelled")).alias("pooled"),
        count("*").alias("siblings"),
        F.min("segment").alias("first"),
    )
    pooled = col("pooled")
    similar = F.pow(share - pooled, 2) * col(
        "labelled"
    ) <= settings.merge_z**2 * pooled * (1 - pooled)
    pool_name = format_string("{%s|...}", "first")
    name = when(col("pool") == _RARE_POOL, "*").when(
        similar & (col("siblings") > 1), pool_name
    )
    merged = frames.skew_safe_join(branches, pools, [*node, "pool"]).select(
        *node, "segment", name.alias("name")
    )
    named = frames.skew_safe_join(steps, merged, [*node, "segment"], "left")
    return named.withColumn(
        "template", concat_ws("/", "template", coalesce("name", "segment"))
    )[paths.columns]


def _sum_counts(paths: DataFrame, *keys: str) -> DataFrame:
    return paths.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _normalize_path(path: Column) -> Column:
    """A path without its outer slashes, and with wildcards for identifiers and numbers."""
    return regexp_replace(
        regexp_replace(btrim(path, lit("/")), _IDENTIFIER_PATTERN, "{id}"),
        "[0-9]+",
        "{n}",
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    dotted_host = concat(lit("."), "host")
    fits = []
    for rule in sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    ):
        found = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        fits.append(
            when(
                dotted_host.endswith(f".{rule.host}")
                & col("path").startswith(rule.path),
                found,
            )
        )
    return coalesce(*fits, lit(None).cast("struct<rule: string, verdict: string>"))
