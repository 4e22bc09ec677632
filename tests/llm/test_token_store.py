from collections import Counter
from itertools import accumulate
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from layerloom.llm import queries
from layerloom.llm.grammar import Grammar
from layerloom.llm.token_store import read_range, read_tokens, write_tokens
from layerloom.llm.word_encoder import WordEncoder, broadcast_encoder
from layerloom.session import overridden
from tests.llm.corpora import make_dataframe, make_edge_case_documents, vocabulary

TOKENIZER_PATH = vocabulary("word_bpe_49k.json")
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
WORD_ENCODER = WordEncoder(Path(TOKENIZER_PATH).read_text("utf-8"))
TOKEN_SEQUENCES = st.lists(st.integers(0, 3) | st.just(2**32 - 1), max_size=6)
EDGE_CASE_FRAGMENTS = [
    *"asStÉİǅΣßµяЁ'.,!|<>_1 \n\t\u00a0\u0301\u030c\u0338",
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def ids_of(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def unpacked(ids):
    return np.frombuffer(ids, "<u4").tolist()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_word_encoder_matches_full_text_tokenization(texts):
    assert list(
        map(unpacked, WORD_ENCODER.encode(pa.array(texts)).to_pylist())
    ) == list(map(ids_of, texts))


def test_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="independently"):
        broadcast_encoder(spark, vocabulary("byte_bpe_50k.json"))


@settings(deadline=None)
@example([([7], 1000)], 13, 500)
@given(
    st.lists(st.tuples(TOKEN_SEQUENCES, st.integers(1, 30)), max_size=8),
    st.integers(0, 200),
    st.integers(0, 200),
)
def test_grammar_round_trip_and_range_extraction(runs, start, length):
    ids = [token for phrase, repeats in runs for token in phrase * repeats]
    grammar = Grammar.from_bytes(Grammar.compress(np.array(ids, np.uint32)).to_bytes())
    assert grammar.expand().tolist() == ids
    assert (
        grammar.extract(start, start + length).tolist() == ids[start : start + length]
    )


def test_nested_rules_store_expanded_lengths():
    phrase = np.random.default_rng(1).permutation(50_000)[:100]
    grammar = Grammar.compress(np.tile(phrase, 200))

    def get_expanded_length(symbol):
        return (
            1
            if symbol < 100
            else sum(map(get_expanded_length, grammar.rules[symbol - 100]))
        )

    assert grammar.lengths.tolist() == [
        get_expanded_length(100 + rule) for rule in range(len(grammar.rules))
    ]
    assert grammar.lengths.max() >= 100 and len(grammar.to_bytes()) < 1000
    with pytest.raises(ValueError, match="not a whole grammar"):
        Grammar.from_bytes(grammar.to_bytes()[:-1])


def test_grammar_supports_symbols_wider_than_16_bits():
    ids = np.tile(np.random.default_rng(2).permutation(60_000), 4)
    grammar = Grammar.from_bytes(Grammar.compress(ids).to_bytes())
    assert grammar.sequence.max() > 2**16 and np.array_equal(grammar.expand(), ids)


def test_edge_case_documents_are_stored_in_order_across_shards(spark, tmp_path):
    docs_df = make_dataframe(spark, make_edge_case_documents())
    path = str(tmp_path / "store")
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_tokens(
            docs_df,
            path,
            encoder=broadcast_encoder(spark, TOKENIZER_PATH),
            end_id=1,
            shard_bytes=200,
        )
    rows = read_tokens(spark, path).orderBy("start").collect()
    expected = [
        (doc_id, (*ids_of(text), 1)) for doc_id, text in make_edge_case_documents()
    ]
    assert Counter((row.doc_id, tuple(unpacked(row.ids))) for row in rows) == Counter(
        expected
    )
    assert [row.doc_id for row in rows] == [
        *sorted(row[0] for row in expected if row[0] is not None),
        None,
    ]
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )

    stream = unpacked(b"".join(row.ids for row in rows))
    for start, stop in [(17, 3000), (len(stream) - 5, len(stream) + 5)]:
        chunks = sorted(read_range(spark, path, start, stop).collect())
        assert (
            chunks[0].start == start
            and [token for chunk in chunks for token in chunk.ids] == stream[start:stop]
        )
    with pytest.raises(FileExistsError):
        write_tokens(docs_df, path)


def test_packed_ids_are_stored_unchanged(spark, tmp_path):
    ids = np.array([5, 70_000] * 9, "<u4").tobytes()
    docs_df = spark.createDataFrame(
        [("b", ids), ("a", None)], "name string, ids binary"
    )
    write_tokens(
        docs_df, path := str(tmp_path / "store"), id_col="name", content_col="ids"
    )
    assert sorted(read_tokens(spark, path).collect()) == [
        ("a", 0, 0, b""),
        ("b", 0, 18, ids),
    ]


def test_stored_tokens_query_returns_offsets_and_checksums(spark, sample_dir):
    expected, start = [], 0
    for row in (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = np.array([*ids_of(row["text"]), 1], "<u4")
        expected.append((row["doc_id"], start, len(ids), crc32(ids)))
        start += len(ids)
    assert sorted(queries.stored_tokens(spark, sample_dir).collect()) == expected


def test_empty_input(spark, tmp_path):
    write_tokens(
        make_dataframe(spark, []),
        path := str(tmp_path / "store"),
        encoder=broadcast_encoder(spark, TOKENIZER_PATH),
    )
    assert read_tokens(spark, path).collect() == []
