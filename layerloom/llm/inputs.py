"""Corpus table readers and production defaults shared by the queries and the pipeline."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, crc32

from layerloom.batches import to_struct
from layerloom.llm import frames, packing, toxicity
from layerloom.llm.arrays import TOKEN_ID
from layerloom.llm.crf import Tagger
from layerloom.llm.word_encoder import broadcast_encoder
from layerloom.session import apply_default_settings

BYTE_BPE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SEQUENCE_LENGTH = 2048

# Spark redacts settings with "secret" in their name from its logs.
SURROGATE_KEY_SETTING = "spark.layerloom.surrogates.secret"

_PUBLIC_SURROGATE_KEY = "layerloom"
_NUM_FOLDS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table from ``data_dir``."""
    return apply_default_settings(spark).read.parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(tokenizer_dir, filename)


def surrogate_key(spark: SparkSession) -> bytes:
    """Return the session's HMAC key for PII surrogates. The public default lets anyone verify a guessed value."""
    return spark.conf.get(SURROGATE_KEY_SETTING, _PUBLIC_SURROGATE_KEY).encode()


def is_held_out() -> Column:
    """Return a predicate for the holdout set: the 20% of document ids whose labels are excluded from training."""
    return crc32(col("doc_id").cast("string")) % _NUM_FOLDS == 0


def train_toxicity_tagger(docs: DataFrame, data_dir: str) -> Tagger:
    """Train a tagger on the documents that have labels in ``data_dir``, excluding the holdout set."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels").filter(
        ~is_held_out()
    )
    return toxicity.fit_tagger(toxicity.label_tokens(docs, labels))


def build_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents by token count, including EOS. Documents with identical tokens form a duplicate cluster."""
    encode = broadcast_encoder(
        docs.sparkSession, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    )

    @arrow_udf("n_tokens long, cluster long")
    def compute_token_stats(texts: pa.Array) -> pa.Array:
        token_bytes = encode(texts).to_pylist()
        return to_struct(
            n_tokens=np.fromiter(map(len, token_bytes), np.int64) // TOKEN_ID.itemsize
            + 1,
            cluster=np.fromiter(
                map(xxhash.xxh64_intdigest, token_bytes), np.uint64
            ).view(np.int64),
        )

    token_stats = docs.select(
        "doc_id",
        "source",
        compute_token_stats(frames.sanitize_text("text")).alias("measured"),
    )
    return packing.pack_documents(
        token_stats.select("doc_id", "source", "measured.*"), SEQUENCE_LENGTH
    )
