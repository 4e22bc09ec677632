"""End-to-end tests for the corpus pipeline. The toxic terms and the email address are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    preserves_extra_columns,
    make_edge_case_documents,
    make_random_text,
    vocabulary,
)

COLUMNS = {
    "doc_id": "int64",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "int64",
}
SCHEMA = pa.schema(COLUMNS | dict.fromkeys(CONFLICTING_COLUMNS, "string"))
FOOTER = make_random_text("footer", 30)

TOXIC_DOCS = [
    (i, f"{make_random_text(i, 30)} grobnik {make_random_text(f'end {i}', 30)}")
    for i in range(30)
]
CLEAN_DOCS = [(i, f"{make_random_text(i, 60)}\n{FOOTER} {i}") for i in range(30, 200)]
REFORMATTED_DOCS = [
    (200, make_random_text("wrapped", 200)),
    (201, make_random_text("wrapped", 200).upper().replace(" ", "\t")),
]
PII_DOCS = [(202, f"{make_random_text(202, 20)} jo@example.org")]


def write_tables(data_dir, docs):
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": [None, "a", "b", "c"][i % 4],
            "n_chars": len(text or ""),
        }
        | dict.fromkeys(CONFLICTING_COLUMNS, "extra")
        for i, (doc_id, text) in enumerate(docs)
    ]
    pq.write_table(pa.Table.from_pylist(rows, SCHEMA), data_dir / "documents.parquet")
    pq.write_table(
        pa.table({"doc_id": range(200), "toxic": [1] * 30 + [0] * 170}),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def after(spark, tmp_path_factory):
    """Run the pipeline and return each stage's output rows, keyed by stage name."""
    tmp_dir = tmp_path_factory.mktemp("corpus")
    data_dir = write_tables(
        tmp_dir,
        TOXIC_DOCS
        + CLEAN_DOCS
        + REFORMATTED_DOCS
        + PII_DOCS
        + make_edge_case_documents(),
    )
    corpus_pipeline.run(spark, data_dir, f"{tmp_dir}/out")
    return {
        name: pq.read_table(f"{tmp_dir}/out/{name}").to_pylist()
        for name, _ in corpus_pipeline.STAGES
    }


def get_texts_by_id(rows):
    return {row["doc_id"]: row["text"] for row in rows}


def test_stages_preserve_input_columns(after):
    for rows in list(after.values())[:-1]:
        assert list(rows[0]) == SCHEMA.names and preserves_extra_columns(rows)
        assert all(
            row["n_chars"] == len(row["text"])
            for row in rows
            if row["text"] is not None
        )


def test_toxicity_stage_drops_only_toxic_documents(after):
    retained_docs = [(row["doc_id"], row["text"]) for row in after["toxicity"]]
    assert sorted(retained_docs, key=str) == sorted(
        CLEAN_DOCS + REFORMATTED_DOCS + PII_DOCS + make_edge_case_documents(), key=str
    )


def test_line_dedup_keeps_only_first_footer(after):
    assert len(after["line_dedup"]) == len(after["toxicity"])
    assert [
        row["doc_id"] for row in after["line_dedup"] if FOOTER in (row["text"] or "")
    ] == [30]


def test_simhash_stage_deduplicates_copies_and_blank_documents(after):
    assert get_texts_by_id(after["line_dedup"]).keys() - get_texts_by_id(
        after["simhash_near_dedup"]
    ).keys() == {201, 9001, 9002}
    assert len(after["simhash_near_dedup"]) == len(after["line_dedup"]) - 4


def test_pii_stage_masks_only_email_address(after):
    before, masked = (
        {(row["doc_id"], row["text"]) for row in after[name]}
        for name in ("simhash_near_dedup", "pii")
    )
    ((doc_id, text),) = masked - before
    assert (
        before - masked == set(PII_DOCS)
        and doc_id == 202
        and "@" in text
        and "example" not in text
    )


def test_all_remaining_tokens_are_packed(after):
    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    total_tokens = sum(
        len(tokenizer.encode(row["text"] or "", add_special_tokens=False)) + 1
        for row in after["pii"]
    )
    chunks = after["best_fit_packing"]
    assert sum(chunk["n_tokens"] for chunk in chunks) == total_tokens
    assert {chunk["doc_id"] for chunk in chunks} == get_texts_by_id(after["pii"]).keys()
    assert max(chunk["offset"] + chunk["n_tokens"] for chunk in chunks) == 2048


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [])).collect() == []
