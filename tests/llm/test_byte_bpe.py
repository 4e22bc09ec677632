from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from layerloom.llm import byte_bpe, queries
from tests.llm.corpora import make_dataframe, make_edge_case_documents, vocabulary

RANKS = byte_bpe.load_ranks(vocabulary("byte_bpe_50k.tiktoken"))
REFERENCE_TOKENIZER = tiktoken.Encoding(
    "ranks", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={}
)


def encode_packed_ids(text):
    return np.array(REFERENCE_TOKENIZER.encode_ordinary(text or ""), "<u4").tobytes()


@settings(deadline=None)
@given(
    st.text(st.characters(exclude_categories=["Cs", "Cn"]))
    | st.text("aer'st 1\n\x1c\u00a0")
)
def test_encode_word_matches_tiktoken(text):
    words = regex.findall(byte_bpe.SPLIT_PATTERN, text)
    ids = [
        token for word in words for token in byte_bpe.encode_word(word.encode(), RANKS)
    ]
    assert ids == REFERENCE_TOKENIZER.encode_ordinary(text)


@pytest.mark.parametrize("block_bytes", [1, 500])
def test_edge_case_documents_round_trip_across_blocks(spark, block_bytes):
    encoded_df = byte_bpe.encode(
        make_dataframe(spark, make_edge_case_documents()),
        RANKS,
        shards=3,
        block_bytes=block_bytes,
    )
    expected = [
        (doc_id, encode_packed_ids(text), (text or "").encode())
        for doc_id, text in make_edge_case_documents()
    ]
    assert Counter(map(tuple, byte_bpe.decode(encoded_df, RANKS).collect())) == Counter(
        expected
    )


def test_decode_handles_null_and_unknown_ids(spark):
    ids_df = spark.createDataFrame(
        [(None,), (encode_packed_ids("ok") + b"\xff" * 4,)], "ids binary"
    )
    assert [row.decoded for row in byte_bpe.decode(ids_df, RANKS).collect()] == [
        None,
        "ok\ufffd".encode(),
    ]


def test_round_trip_query_hashes_ids_and_decoded_bytes(spark, sample_dir):
    expected = []
    for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        ids = encode_packed_ids(row["text"])
        text = row["text"].encode()
        expected.append(
            (
                row["doc_id"],
                len(ids) // 4,
                sha256(ids).hexdigest(),
                sha256(text).hexdigest(),
            )
        )
    assert sorted(queries.byte_bpe_round_trip(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_empty_input(spark):
    assert (
        byte_bpe.decode(
            byte_bpe.encode(make_dataframe(spark, []), RANKS), RANKS
        ).collect()
        == []
    )
