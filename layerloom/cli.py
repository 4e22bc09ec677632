"""CLI for running digit jobs on text folders and built-in queries on a data folder."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from layerloom.jobs import digits
from layerloom.jobs.predictions import evaluate_outputs
from layerloom.operators.examples import DIGIT_CLASSES, DIGIT_PIXELS, STATUS_GOOD
from layerloom.plans.catalog import all_queries
from layerloom.session import build_session, overridden
from layerloom.sources.digit_lines import LineFormat
from layerloom.sources.folders import (
    OUTPUT_DIR_KEY,
    list_child_names,
    require_paths_absent,
    work_folder,
)
from layerloom.sources.models import load_network
from layerloom.sources.text import paths_by_folder_name, stream_lines
from layerloom.streaming.monitoring import (
    read_class_counts,
    score_and_count_classes,
    class_counts_folder,
)
from layerloom.streaming.scoring import read_quarantined_lines
from layerloom.streaming.sinks import await_all, table_path
from layerloom.training.optimizers import DEFAULT_ITERATIONS, DEFAULT_TOLERANCE

_MAX_DISPLAY_ROWS = 100
_MAX_DISPLAY_CHARS = 60


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.run(args)
    except (AnalysisException, FileExistsError, LookupError, ValueError) as exc:
        parser.exit(1, f"{parser.prog} {args.command}: {exc}\n")


def _train(args: argparse.Namespace) -> None:
    """Train a network on digit text files and report its error on the test files."""
    result = digits.train_and_test(
        _session_from_args(args),
        args.train,
        args.test,
        args.output,
        start_model=args.start_model,
        start_model_name=args.model_name,
        model_path=args.save_model,
        quarantine=args.quarantine,
        strict=args.strict,
        hidden=args.hidden,
        max_iterations=args.max_iterations,
        tolerance=args.tolerance,
        seed=args.seed,
        line_format=_line_format_from_args(args),
    )
    print(
        f"Started from {args.start_model or f'random weights with seed {result.fit.seed}'}."
    )
    print(
        f"Trained on {result.fit.rows} lines in {result.train_seconds}s ({result.fit.iterations} iterations)."
    )
    print(
        f"Error rate on {result.test_rows} test lines: {result.error_rate}. Accuracy: {result.accuracy}."
    )
    _print_quarantine_summary(result.quarantined, result.quarantine)


def _score(args: argparse.Namespace) -> None:
    """Score digit text files with a saved model and write each prediction with its target, or input if unlabelled."""
    result = digits.score(
        _session_from_args(args),
        args.model,
        args.input,
        args.output,
        model_name=args.model_name,
        quarantine=args.quarantine,
        strict=args.strict,
        line_format=_line_format_from_args(args),
    )
    print(f"Wrote {result.predictions.count()} predictions to {args.output}.")
    _print_quarantine_summary(result.quarantined, result.quarantine)


def _evaluate(args: argparse.Namespace) -> None:
    """Report a saved model's error rate and accuracy on each folder of digit text files."""
    options = {
        "model_name": args.model_name,
        "strict": args.strict,
        "line_format": _line_format_from_args(args),
    }
    _report(
        digits.evaluate(
            _session_from_args(args),
            args.model,
            paths_by_folder_name(args.inputs),
            **options,
        ),
        args,
    )


def _validate(args: argparse.Namespace) -> None:
    """Count the valid and invalid lines in each digit text file."""
    counts = digits.validate(
        _session_from_args(args),
        paths_by_folder_name(args.inputs),
        _line_format_from_args(args),
    ).drop("first_line_id")
    _report(
        counts.orderBy(col("verdict") == STATUS_GOOD, "folder", "file_name", "verdict"),
        args,
    )


def _ingest(args: argparse.Namespace) -> None:
    """Ingest digit text files into a table of examples and quarantine invalid lines."""
    options = {"strict": args.strict, "line_format": _line_format_from_args(args)}
    examples = digits.ingest(
        _session_from_args(args),
        paths_by_folder_name(args.inputs),
        args.table,
        **options,
    )
    invalid_df = digits.read_ingested_quarantine(examples.sparkSession, args.table)
    print(
        f"Stored {examples.count()} examples and set {invalid_df.count()} lines aside."
    )


def _watch(args: argparse.Namespace) -> None:
    """Score digit text files as they arrive and keep running class counts. Restarts resume from the checkpoint."""
    spark = _session_from_args(args)
    network = load_network(spark, args.model, args.model_name)
    lines = stream_lines(spark, args.input)
    await_all(
        score_and_count_classes(
            lines,
            network,
            args.output,
            args.interval,
            _line_format_from_args(args),
            args.keep_snapshots,
        )
    )
    read_class_counts(spark, class_counts_folder(args.output)).orderBy(
        "label", "predicted_class"
    ).show(_MAX_DISPLAY_ROWS)
    _print_quarantine_summary(
        read_quarantined_lines(spark, args.output), table_path(args.output)
    )


def _evaluate_outputs(args: argparse.Namespace) -> None:
    """Recompute the error rate and accuracy of earlier runs from their text output folders."""
    _report(
        evaluate_outputs(_session_from_args(args), paths_by_folder_name(args.inputs)),
        args,
    )


def _run_query(args: argparse.Namespace) -> None:
    """Run a built-in query on a data folder and print the paths of the models and tables it saves."""
    spark = _session_from_args(args)
    require_paths_absent(spark, args.output)
    output_root = (
        args.save_to
        or spark.conf.get(OUTPUT_DIR_KEY, None)
        or work_folder(spark, args.name)
    )
    existing_names = list_child_names(spark, output_root)
    with overridden(spark, {OUTPUT_DIR_KEY: output_root}):
        _report(all_queries()[args.name](spark, args.data_dir), args)
    for name in sorted(
        set(list_child_names(spark, output_root)).difference(existing_names)
    ):
        print(f"Saved {output_root}/{name}")


def _list_queries(_: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in all_queries().items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def _report(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(_MAX_DISPLAY_ROWS, _MAX_DISPLAY_CHARS)


def _print_quarantine_summary(invalid_df: DataFrame, quarantine_path: str) -> None:
    print(f"Bad lines set aside: {invalid_df.count()}, in {quarantine_path}.")


def _session_from_args(args: argparse.Namespace) -> SparkSession:
    return build_session(f"layerloom {args.command}", args.master)


def _line_format_from_args(args: argparse.Namespace) -> LineFormat:
    return LineFormat(args.pixels, args.classes, not getattr(args, "unlabelled", False))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "layerloom", description="Train and use feed-forward networks on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    line_format, unlabelled, strict, quarantine, model, inputs, report = (
        argparse.ArgumentParser(add_help=False) for _ in range(7)
    )
    line_format.add_argument(
        "--pixels",
        type=int,
        default=DIGIT_PIXELS,
        help="grey values per line (%(default)s)",
    )
    line_format.add_argument(
        "--classes",
        type=int,
        default=DIGIT_CLASSES,
        help="number of classes (%(default)s)",
    )
    unlabelled.add_argument(
        "--unlabelled",
        action="store_true",
        help="the lines hold grey values but no label",
    )
    strict.add_argument("--strict", action="store_true", help="fail on any bad line")
    quarantine.add_argument(
        "--quarantine", help="new folder for the bad lines and their reasons"
    )
    model.add_argument("model", help="saved model, or a table of them")
    model.add_argument(
        "--model-name", help="which model to take from a table of several"
    )
    inputs.add_argument("inputs", nargs="+", help="text folders")
    report.add_argument(
        "--output",
        help="new folder for the whole result as Parquet, instead of printing its start",
    )

    train = add_command("train", _train, line_format, strict, quarantine)
    train.add_argument("train", help="training files")
    train.add_argument("test", help="test files")
    train.add_argument("output", nargs="?", help="new folder for the test predictions")
    train.add_argument(
        "--hidden",
        type=int,
        nargs="*",
        default=digits.DIGIT_HIDDEN_WIDTHS,
        help="hidden widths (100)",
    )
    train.add_argument(
        "--max-iterations",
        type=int,
        default=DEFAULT_ITERATIONS,
        help="iteration limit (%(default)s)",
    )
    train.add_argument(
        "--tolerance",
        type=float,
        default=DEFAULT_TOLERANCE,
        help="convergence tolerance (%(default)s)",
    )
    train.add_argument(
        "--seed", type=int, help="seed of the start weights; by default a fresh one"
    )
    train.add_argument(
        "--start-model", help="saved model to train further, instead of random weights"
    )
    train.add_argument(
        "--model-name", help="which start model to take from a table of several"
    )
    train.add_argument("--save-model", help="new folder for the trained model")

    score = add_command(
        "score", _score, model, line_format, unlabelled, strict, quarantine
    )
    score.add_argument("input", help="digit text files")
    score.add_argument("output", help="new folder for the predictions")

    add_command("evaluate", _evaluate, model, inputs, line_format, strict, report)
    add_command("validate", _validate, inputs, line_format, report)

    ingest = add_command("ingest", _ingest, inputs, line_format, strict)
    ingest.add_argument("table", help="folder of the table; a rerun adds a new version")

    watch = add_command("watch", _watch, model, line_format, unlabelled)
    watch.add_argument("input", help="folder to watch")
    watch.add_argument(
        "output", help="folder for the scored lines, the tally and the checkpoints"
    )
    watch.add_argument(
        "--interval",
        help="such as '1 minute'; without it, stop when all files are done",
    )
    watch.add_argument(
        "--keep-snapshots",
        type=int,
        help="remove this run's tally versions beyond so many",
    )

    add_command("evaluate-outputs", _evaluate_outputs, inputs, report)

    query = add_command("query", _run_query, report)
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the command 'queries'"
    )
    query.add_argument("data_dir", help="folder of Parquet tables")
    query.add_argument(
        "--save-to", help="folder for the models and tables that the query saves"
    )
    add_command("queries", _list_queries)
    return parser
