"""Predefined corpus queries. Each applies one operator with production settings to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, crc32, length, sha2, size

from layerloom.llm import byte_bpe, inputs, token_store, toxicity, url_filter
from layerloom.llm.arrays import TOKEN_ID
from layerloom.llm.embedding_dedup import find_near_duplicate_vectors
from layerloom.llm.inputs import read_corpus_table, resolve_tokenizer_path
from layerloom.llm.line_dedup import dedup_lines
from layerloom.llm.pii import replace_personal_data
from layerloom.llm.quality import assess_quality
from layerloom.llm.simhash import find_near_duplicate_groups
from layerloom.llm.url_filter import ALLOW, BLOCK, Rule
from layerloom.llm.word_encoder import broadcast_encoder
from layerloom.sources.folders import work_folder

NEAR_COSINE = 0.93

URL_RULES = (
    Rule(ALLOW, "org"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)

# URL keywords that indicate gambling, adult, pharmacy or advertising spam.
SPAM_WORDS = "ads adult bets betting casino escort gambling payday pills poker porn spam viagra xxx".split()


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, along with the surrogate positions."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, inputs.surrogate_key(spark)).withColumn(
        "n_replaced", size("surrogates")
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label matches at cosine similarity >= 0.93, and its connected component."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), NEAR_COSINE, group_col="label"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in packed 2,048-token sequences. No sequence repeats a source or text."""
    return inputs.build_training_sequences(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its connected component at Hamming distance <= 3."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    ranks = byte_bpe.load_ranks(
        resolve_tokenizer_path(inputs.BYTE_BPE_RANKS, tokenizer_dir)
    )
    return byte_bpe.decode(
        byte_bpe.encode(read_corpus_table(spark, data_dir, "documents"), ranks), ranks
    ).select(
        "doc_id",
        (length("ids") / TOKEN_ID.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page. If no rule matches, use URL templates trained on spam keywords in the host and path."""
    host = url_filter.url_host(col("url"))
    path = url_filter.url_path(col("url"))
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.filter_urls(
        pages, URL_RULES, url_filter.has_word(concat(host, path), SPAM_WORDS)
    ).drop("url")


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a compressed token store, then read them back and return their offsets and checksums."""
    path = work_folder(spark, "tokens")
    encoder = broadcast_encoder(
        spark, resolve_tokenizer_path(inputs.WORD_TOKENIZER, tokenizer_dir)
    )
    token_store.write_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        path,
        encoder=encoder,
        end_id=inputs.EOS_TOKEN_ID,
    )
    return (
        token_store.read_tokens(spark, path)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are exact or near duplicates of an earlier line in the corpus."""
    return dedup_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, using a model trained without the held-out labels."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return toxicity.score_toxicity(
        docs, inputs.train_toxicity_tagger(docs, data_dir)
    ).select(
        "doc_id",
        inputs.is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        "spans",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, quality filter result and probability of being good."""
    scored = assess_quality(read_corpus_table(spark, data_dir, "documents")).documents
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "quality")
