"""Batch jobs for digit text files: train and test, score, evaluate, validate and ingest.

Each job accepts text folders or a table of lines, and reads and validates every line once. Invalid lines
are skipped and reported. With ``strict``, an invalid line fails the job before any output is written.
"""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    url_decode,
    url_encode,
    when,
)

from layerloom.network import Network
from layerloom.operators.examples import STATUS_GOOD
from layerloom.operators.metrics import error_summary
from layerloom.operators.scoring import classify, with_squared_error
from layerloom.sources.digit_lines import DIGITS, PIXEL_TEXT, LineFormat, scaled_pixels
from layerloom.sources.folders import (
    VersionStore,
    checkpoint_dataframe,
    require_paths_absent,
    work_folder,
)
from layerloom.sources.models import load_network, save_network
from layerloom.sources.pair_lines import write_pairs
from layerloom.sources.tables import report_table, write_and_read
from layerloom.sources.text import LineSource, load_lines
from layerloom.training.fitting import evaluate_networks, train
from layerloom.training.optimizers import (
    DEFAULT_ITERATIONS,
    DEFAULT_TOLERANCE,
    FitResult,
)

# The digit network has one hidden layer of 100 nodes.
DIGIT_HIDDEN_WIDTHS = (100,)

_INGESTED_SCHEMA = (
    "line_id bigint, file_name string, label int, features array<double>, target array<double>, line string, "
    "reason string, status string, folder string"
)
_SUMMARY_SCHEMA = (
    "train_rows bigint, test_rows bigint, bad_lines bigint, iterations int, train_loss double, error_rate double, "
    "train_seconds bigint"
)
_WARM_START_SUMMARY_SCHEMA = (
    "topology array<int>, train_rows bigint, test_rows bigint, bad_lines bigint, start_loss double, "
    "start_error_rate double, iterations int, weights array<double>, train_loss double, error_rate double"
)
_STATUS_BAD = "bad"


class BadLineError(ValueError):
    """Raised when a job encounters an invalid line in strict mode."""


@dataclass(frozen=True)
class ScoringResult:
    """Predictions for valid lines, quarantined lines with their ``reason``, and the quarantine path."""

    predictions: DataFrame
    quarantined: DataFrame
    quarantine: str


@dataclass(frozen=True)
class DigitRunResult(ScoringResult):
    """Result of ``train_and_test``. Error rates are the mean error per test row, or ``None`` with no test rows.

    ``start_error_rate`` is the error rate of the initial model, and is only set for warm starts.
    """

    fit: FitResult
    train_seconds: int
    test_rows: int
    error_rate: float | None
    accuracy: float | None
    start_error_rate: float | None

    def summary(self) -> DataFrame:
        """Return a single-row report of the counts, training time and test error."""
        return self._report(_SUMMARY_SCHEMA)

    def progress(self) -> DataFrame:
        """Return a single-row report of the counts, new weights, and loss and test error before and after training."""
        return self._report(_WARM_START_SUMMARY_SCHEMA)

    def _report(self, schema: str) -> DataFrame:
        row = {**self.fit.report(), **vars(self), "bad_lines": self.quarantined.count()}
        return report_table(self.predictions.sparkSession, [row], schema)


def train_and_test(
    spark: SparkSession,
    train_lines: LineSource,
    test_lines: LineSource,
    output: str | None = None,
    *,
    start_model: str | None = None,
    start_model_name: str | None = None,
    model_path: str | None = None,
    quarantine: str | None = None,
    strict: bool = False,
    hidden: Sequence[int] = DIGIT_HIDDEN_WIDTHS,
    max_iterations: int = DEFAULT_ITERATIONS,
    tolerance: float = DEFAULT_TOLERANCE,
    seed: int | None = None,
    line_format: LineFormat = DIGITS,
) -> DigitRunResult:
    """Train a network from random weights, or warm-start from the saved ``start_model``, then score the test lines.

    If the paths are given, prediction-target pairs are written as text to ``output`` and the network is saved to
    ``model_path``, from which a later run can warm-start. Training time includes reading and parsing the lines.
    """
    require_paths_absent(spark, output, model_path, quarantine)
    initial_network = (
        load_network(spark, start_model, start_model_name) if start_model else None
    )
    start_time = time.monotonic()
    lines = load_lines(spark, train_lines)
    combined_df = lines.withColumn("use", lit("train")).unionByName(
        load_lines(spark, test_lines), True
    )
    parsed_df = line_format.parse(combined_df).withColumn(
        "use", _status_column(coalesce("use", lit("test")))
    )
    parsed_df = _write_partitioned_and_read(
        parsed_df, "use", work_folder(spark, "parsed-lines")
    )
    train_df, test_df, invalid_df = (
        parsed_df.filter(col("use") == split).drop("use")
        for split in ("train", "test", _STATUS_BAD)
    )
    quarantine_result = _quarantine_bad_lines(
        invalid_df.select(*lines.columns, "reason"), quarantine, strict
    )

    options = {
        "start": initial_network,
        "seed": seed,
        "max_iterations": max_iterations,
        "tolerance": tolerance,
    }
    fit = train(train_df, hidden, inputs=PIXEL_TEXT, **options)
    train_seconds = int(time.monotonic() - start_time)
    if model_path:
        save_network(spark, fit.network, model_path)

    predictions = _filter_valid_rows(
        checkpoint_dataframe(_score_parsed_lines(test_df, fit.network, line_format))
    )
    if output:
        write_pairs(predictions, output)
    metrics = error_summary(predictions).first()
    start_error_rate = (
        evaluate_networks(test_df, [initial_network], PIXEL_TEXT).means[0]
        if initial_network
        else None
    )
    return DigitRunResult(
        predictions,
        *quarantine_result,
        fit,
        train_seconds,
        metrics.n,
        metrics.error_rate,
        metrics.accuracy,
        start_error_rate,
    )


def score(
    spark: SparkSession,
    model_path: str,
    lines: LineSource,
    output: str,
    *,
    model_name: str | None = None,
    quarantine: str | None = None,
    strict: bool = False,
    line_format: LineFormat = DIGITS,
) -> ScoringResult:
    """Score valid lines with a saved model and write the results to a new folder.

    Labelled lines are written as prediction-target pairs in text format. Unlabelled lines are written as a
    Parquet table with each line's scaled ``features`` and its prediction.
    """
    require_paths_absent(spark, output, quarantine)
    network = load_network(spark, model_path, model_name)
    lines = load_lines(spark, lines)
    scored_df = checkpoint_dataframe(score_each_line(lines, network, line_format))
    quarantine_result = _quarantine_bad_lines(
        scored_df.filter(isnotnull("reason")).select(*lines.columns, "reason"),
        quarantine,
        strict,
    )
    if not line_format.labelled:
        return ScoringResult(
            write_and_read(
                _filter_valid_rows(scored_df).drop("label", "target", "squared_error"),
                output,
            ),
            *quarantine_result,
        )
    write_pairs(_filter_valid_rows(scored_df), output)
    return ScoringResult(_filter_valid_rows(scored_df), *quarantine_result)


def score_each_line(
    lines: DataFrame, network: Network, line_format: LineFormat = DIGITS
) -> DataFrame:
    """Parse and score lines in a single pass.

    Valid lines get a prediction, class and error; invalid lines keep the raw ``line`` and a rejection ``reason``.
    Unlabelled lines have no error value and keep their ``features`` instead.
    """
    return _score_parsed_lines(line_format.parse(lines), network, line_format)


def evaluate(
    spark: SparkSession,
    model_path: str,
    folders: Mapping[str, str],
    *,
    model_name: str | None = None,
    strict: bool = False,
    line_format: LineFormat = DIGITS,
) -> DataFrame:
    """Compute a saved model's error rate and accuracy per named text folder in one pass, including empty folders."""
    network = load_network(spark, model_path, model_name)
    scored_df = score_each_line(load_lines(spark, folders), network, line_format)
    if strict:
        _fail_on_bad_line(scored_df := checkpoint_dataframe(scored_df))
    folders_df = report_table(
        spark, [{"folder": name} for name in folders], "folder string"
    )
    return (
        folders_df.join(error_summary(scored_df, ["folder"]), "folder", "left")
        .fillna(0, ["n", "skipped"])
        .select(
            "folder",
            "n",
            col("skipped").alias("bad_lines"),
            "total_error",
            "error_rate",
            "accuracy",
        )
    )


def validate(
    spark: SparkSession, lines: LineSource, line_format: LineFormat = DIGITS
) -> DataFrame:
    """Count lines by file and validation result, and report the lowest ``line_id`` in each group."""
    grouped = load_lines(spark, lines).groupBy(
        "folder", "file_name", line_format.verdict().alias("verdict")
    )
    return grouped.agg(count("*").alias("n"), F.min("line_id").alias("first_line_id"))


def ingest(
    spark: SparkSession,
    lines: LineSource,
    path: str,
    *,
    strict: bool = False,
    line_format: LineFormat = DIGITS,
) -> DataFrame:
    """Store valid lines as scaled features and one-hot targets, partitioned by folder, and quarantine the rest.

    Both are published together as the next version under ``path``, so a rerun never duplicates rows.
    Returns the stored examples.
    """
    parsed_df = line_format.parse(load_lines(spark, lines))
    if strict:
        _fail_on_bad_line(parsed_df := checkpoint_dataframe(parsed_df))
    # Folder names are URL-encoded on disk because some file systems reject certain characters.
    columns = {
        "features": scaled_pixels(),
        "status": _status_column(lit(STATUS_GOOD)),
        "folder": url_encode("folder"),
    }
    with VersionStore(spark, path).writing() as version_path:
        parsed_df.withColumns(columns).drop(PIXEL_TEXT.name).write.partitionBy(
            "status", "folder"
        ).parquet(version_path)
    return read_ingested_examples(spark, path)


def read_ingested_examples(spark: SparkSession, path: str) -> DataFrame:
    """Read the examples from the latest completed ``ingest`` into ``path``."""
    return _read_ingested(spark, path, STATUS_GOOD).select(
        "line_id", "folder", "label", "features", "target"
    )


def read_ingested_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Read the quarantined lines and their ``reason`` from the latest completed ``ingest`` into ``path``."""
    return _read_ingested(spark, path, _STATUS_BAD).select(
        "line_id", "folder", "file_name", "line", "reason"
    )


def _read_ingested(spark: SparkSession, path: str, status: str) -> DataFrame:
    version = VersionStore(spark, path).latest()
    if version is None:
        raise FileNotFoundError(f"nothing has been ingested into {path}")
    ingested_df = (
        spark.read.schema(_INGESTED_SCHEMA)
        .parquet(version.path)
        .filter(col("status") == status)
    )
    return ingested_df.withColumn("folder", url_decode(coalesce("folder", lit(""))))


def _score_parsed_lines(
    parsed_df: DataFrame, network: Network, line_format: LineFormat
) -> DataFrame:
    scored_df = with_squared_error(classify(parsed_df, network, PIXEL_TEXT))
    return (
        scored_df
        if line_format.labelled
        else scored_df.withColumn("features", scaled_pixels())
    ).drop(PIXEL_TEXT.name)


def _status_column(valid_status: Column) -> Column:
    return when(isnull("reason"), valid_status).otherwise(_STATUS_BAD)


def _write_partitioned_and_read(
    df: DataFrame, partition_col: str, path: str
) -> DataFrame:
    df.write.partitionBy(partition_col).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fail_on_bad_line(parsed_df: DataFrame) -> None:
    location_cols = [
        name for name in ("line_id", "folder", "file_name") if name in parsed_df.columns
    ]
    if (
        invalid_row := parsed_df.filter(isnotnull("reason"))
        .select(*location_cols, "reason")
        .first()
    ):
        raise BadLineError(f"bad line: {invalid_row.asDict()}")


def _quarantine_bad_lines(
    invalid_df: DataFrame, quarantine: str | None, strict: bool
) -> tuple[DataFrame, str]:
    if strict:
        _fail_on_bad_line(invalid_df)
    path = quarantine or work_folder(invalid_df.sparkSession, "quarantine")
    return write_and_read(invalid_df, path), path


def _filter_valid_rows(scored_df: DataFrame) -> DataFrame:
    return scored_df.filter(isnull("reason")).drop("line", "reason")
