"""Preprocess raw documents into packed training sequences.

    spark-submit --py-files layerloom.zip corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full
output of the previous stage. All stages except the last preserve their input columns. See each stage's
operator for how it handles edge cases.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit

from layerloom.llm import frames, inputs
from layerloom.llm.line_dedup import dedup_lines
from layerloom.llm.pii import replace_personal_data
from layerloom.llm.simhash import drop_near_duplicates
from layerloom.llm.toxicity import drop_toxic
from layerloom.session import build_session
from layerloom.sources.folders import require_paths_absent


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a tagger trained on the labels in ``sf_dir``. Documents without text are kept."""
    return drop_toxic(docs, inputs.train_toxicity_tagger(docs, sf_dir))


def remove_duplicate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence. All rows are kept, even if the text is null or becomes empty."""
    return _unwrap_with_updated_text(dedup_lines(_wrap_documents(docs)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each SimHash cluster. Null texts and texts with no words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values, preserving all rows and all other text."""
    return _unwrap_with_updated_text(
        replace_personal_data(_wrap_documents(docs), inputs.surrogate_key(spark))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. Null or empty text yields only the end token."""
    return inputs.build_training_sequences(docs)


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_duplicate_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final result.

    Each stage's output is written as Parquet and read back. It is stored under the stage name in ``output_dir``,
    which must not exist yet, or under ``spark.checkpoint.dir`` if no ``output_dir`` is given.
    """
    require_paths_absent(spark, output_dir)
    docs = inputs.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        docs = (
            frames.stored(result, f"{output_dir}/{name}")
            if output_dir
            else frames.materialize(result, name)
        )
    return docs


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select the ID and text, nesting the original columns in a struct so operators cannot overwrite them."""
    wrapped_df = frames.wrapped(docs, doc_id=col("doc_id"), text=col("text"))
    return wrapped_df.withColumn("row", col("row").withField("text", lit("")))


def _unwrap_with_updated_text(updated_df: DataFrame) -> DataFrame:
    return frames.unwrap_columns(
        updated_df, {"text": col("text"), "n_chars": length("text").cast("long")}
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mask and pack the documents of a folder."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    pieces = run(
        build_session("corpus pipeline"), arguments.data_dir, arguments.output_dir
    )
    print(
        f"Packed {pieces.count()} pieces; every stage's result is in {arguments.output_dir}"
    )
