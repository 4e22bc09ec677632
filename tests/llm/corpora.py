"""Small test corpora with edge-case rows. All texts, including the corrupted ones, are synthetic."""

import os
import re
from random import Random

import pyarrow as pa
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = "row doc id route root first kept lines line words bucket shard label host score n_lines new a.b".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "One TWO",
    "Ünï ÇÖDÉ İstanbul straße ΟΔΟΣ 漢字 かな 😀 e\u0301 \u00a0 \u2003 \x1c\x85 \x00 end",
    "it's  they'll\t'S we'Re 12345 <|endoftext|> x<|startoftext|>y ...!!\n\n\n  indented   \r\n",
    "a" * 3000,
]


def make_random_text(seed, n_words):
    """Generate a text of random lowercase words, nearly all of them distinct."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices("abdefghiklmnoprstuvz", k=rng.randint(3, 8)))
        for _ in range(n_words)
    )


def make_edge_case_documents():
    """Return rows covering null, blank, non-ASCII and very long texts, a null ID, a duplicate row and a reused ID."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 9000),
        (9100, make_random_text("long", 30_000)),
        (None, make_random_text("unnamed", 40)),
    ]
    return [
        *rows,
        *[(9101, make_random_text("repeated", 40))] * 2,
        (-5, make_random_text("first", 40)),
        (-5, make_random_text("second", 40)),
    ]


def make_dataframe(spark, rows, schema=DOCUMENT_SCHEMA):
    """Build a two-partition DataFrame, adding a string column for each conflicting name not in the schema."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = (
        lit("extra").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in schema.names
    )
    return spark.createDataFrame(table).repartition(2).select("*", *extra_columns)


def preserves_extra_columns(rows, but=()):
    return all(
        row[name] == "extra"
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in but
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component, using depth-first search."""
    neighbours = {node: [] for node in nodes}
    components = {}
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    for start in neighbours:
        members, stack = set(), [start]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = members
                members.add(node)
                stack += neighbours[node]
    return components


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
