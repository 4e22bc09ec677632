"""CLI tests for the digit jobs using text files on disk. All input lines, valid and invalid, are synthetic."""

import numpy as np
import pytest

from layerloom import Network
from layerloom.cli import main
from layerloom.jobs import digits
from layerloom.plans.catalog import all_queries
from layerloom.sources.models import load_network
from tests import brute_force as plain

SHAPE_ARGS = ["--pixels", "3", "--classes", "3"]
VALID_LINES = ["255\t0\t0\t0", "0\t255\t51\t1\t\t", "0\t 0\t5.1e2\t+2"]
INVALID_LINES = {
    "": "empty",
    "0,0,0,1": "width",
    "0\t\t51\t1": "pixel",
    "NaN\t0\t0\t1": "pixel",
    "0\t0\t0\t3": "label",
}
VALID_UNLABELLED_LINES = {
    "255\t0\t0": [1, 0, 0],
    "0\t255\t51\t\t": [0, 1, 0.2],
    "0\t 0\t5.1e2 ": [0, 0, 2],
}
INVALID_UNLABELLED_LINES = {
    "\t": "empty",
    "123": "width",
    "0\t0\t0\t1": "width",
    "0\t\t5": "pixel",
    "0\t0\t5x": "pixel",
}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """Return a directory with the input folders and the model, output and quarantine from one training run."""
    root = tmp_path_factory.mktemp("digits")
    labelled = {
        "train": VALID_LINES * 2 + list(INVALID_LINES),
        "test": VALID_LINES,
        "junk": INVALID_LINES,
    }
    for name, lines in {
        **labelled,
        "unlabelled": VALID_UNLABELLED_LINES | INVALID_UNLABELLED_LINES,
    }.items():
        (root / name).mkdir()
        (root / name / "a +%.tsv").write_bytes(
            "".join(f"{line}\r\n" for line in lines).encode()
        )
    (root / "none").mkdir()
    options = ["--hidden", "4", "--seed", "1", "--max-iterations", "12", *SHAPE_ARGS]
    options += ["--save-model", f"{root}/model", "--quarantine", f"{root}/bad"]
    main(["train", f"{root}/train", f"{root}/test", f"{root}/output", *options])
    return root


@pytest.fixture
def run(spark, capsys):
    """Return a function that runs a CLI command and splits each stdout line into table cells."""

    def run(*args):
        main([str(arg) for arg in args])
        return [
            [cell.strip() for cell in line.strip("|").split("|")]
            for line in capsys.readouterr().out.splitlines()
        ]

    return run


@pytest.fixture
def refused(run, capsys):
    def run_expecting_failure(*args):
        with pytest.raises(SystemExit, match="1"):
            run(*args)
        return capsys.readouterr().err

    return run_expecting_failure


def read_output_lines(folder):
    return sorted(
        line
        for part_file in folder.glob("part-*")
        for line in part_file.read_text().splitlines()
    )


def test_train_quarantines_invalid_lines_with_reason(spark, folders):
    quarantined_rows = spark.read.parquet(str(folders / "bad")).collect()
    assert {row.line: row.reason for row in quarantined_rows} == INVALID_LINES
    assert {(row.folder, row.file_name) for row in quarantined_rows} == {
        ("train", "a +%.tsv")
    }


def test_saved_model_reproduces_training_output(run, folders, tmp_path):
    run("score", folders / "model", folders / "test", tmp_path / "output", *SHAPE_ARGS)
    assert len(read_output_lines(tmp_path / "output")) == 3 and read_output_lines(
        tmp_path / "output"
    ) == read_output_lines(folders / "output")


def assert_predictions_match_features(rows, network):
    assert sorted(row.features for row in rows) == sorted(
        VALID_UNLABELLED_LINES.values()
    )
    for row in rows:
        assert row.prediction == pytest.approx(
            plain.outputs(network.topology, network.weights, [row.features])[0]
        )


def test_scores_unlabelled_lines_and_reports_invalid_lines(
    spark, run, folders, tmp_path
):
    stdout = run(
        "score",
        folders / "model",
        folders / "unlabelled",
        tmp_path / "output",
        "--unlabelled",
        *SHAPE_ARGS,
    )
    rows = spark.read.parquet(str(tmp_path / "output")).collect()
    assert_predictions_match_features(rows, load_network(spark, str(folders / "model")))
    count_message, quarantine_dir = stdout[-1][0].removesuffix(".").split(", in ")
    assert count_message == "Bad lines set aside: 5"
    assert {
        row.line: row.reason for row in spark.read.parquet(quarantine_dir).collect()
    } == INVALID_UNLABELLED_LINES


def test_watch_scores_unlabelled_lines_and_reports_cumulative_counts(
    spark, run, folders, tmp_path
):
    (tmp_path / "inbox").mkdir()
    for name in ("a.tsv", "b.tsv"):
        (tmp_path / "inbox" / name).write_bytes(
            (folders / "unlabelled" / "a +%.tsv").read_bytes()
        )
        stdout = run(
            "watch",
            folders / "model",
            tmp_path / "inbox",
            tmp_path / "job",
            "--unlabelled",
            *SHAPE_ARGS,
        )
    assert [cells[:3] for cells in stdout if cells[0] == "NULL"] == [
        ["NULL", digit, "2"] for digit in "012"
    ]
    assert stdout[-1] == [f"Bad lines set aside: 10, in {tmp_path}/job/table."]
    rows = (
        spark.read.parquet(f"{tmp_path}/job/table")
        .filter("reason is null and file_name = 'b.tsv'")
        .collect()
    )
    assert_predictions_match_features(rows, load_network(spark, str(folders / "model")))


def test_warm_start_saves_new_model_with_lower_loss(spark, run, folders, tmp_path):
    args = [
        "train",
        folders / "train",
        folders / "test",
        "--max-iterations",
        "2",
        *SHAPE_ARGS,
    ]
    stdout = run(
        *args, "--start-model", folders / "model", "--save-model", tmp_path / "next"
    )
    assert stdout[0] == [f"Started from {folders}/model."]
    examples = [
        {"features": features, "target": target}
        for features, target in zip(VALID_UNLABELLED_LINES.values(), np.eye(3))
    ]
    old_model, new_model = (
        load_network(spark, str(path))
        for path in (folders / "model", tmp_path / "next")
    )
    assert plain.loss([3, 4, 3], new_model.weights, examples) < plain.loss(
        [3, 4, 3], old_model.weights, examples
    )


def test_train_prints_generated_seed(spark, run, folders, tmp_path):
    options = [
        "--hidden",
        "--max-iterations",
        "0",
        "--save-model",
        tmp_path / "model",
        *SHAPE_ARGS,
    ]
    seed = int(
        run("train", folders / "train", folders / "none", *options)[0][0]
        .removesuffix(".")
        .split()[-1]
    )
    assert list(load_network(spark, str(tmp_path / "model")).weights) == list(
        Network.random([3, 3], seed).weights
    )


def test_model_and_saved_output_report_the_same_error(run, folders):
    stdout = run(
        "evaluate",
        folders / "model",
        *(folders / name for name in ("train", "test", "none")),
        *SHAPE_ARGS,
    )
    report = {
        cells[0]: cells[1:]
        for cells in stdout + run("evaluate-outputs", folders / "output")
    }
    assert report["train"][:2] == ["6", "5"] and report["none"] == [
        "0",
        "0",
        "NULL",
        "NULL",
        "NULL",
    ]
    assert report["test"] == report["output"] and report["test"][-1] == "1.0"


def test_validation_counts_lines_by_verdict(run, folders):
    assert ["junk", "a +%.tsv", "pixel", "2"] in run(
        "validate", folders / "junk", folders / "test", *SHAPE_ARGS
    )


def test_ingest_is_idempotent(spark, run, folders, tmp_path):
    for _ in range(2):
        stdout = run(
            "ingest", folders / "train", folders / "test", tmp_path, *SHAPE_ARGS
        )
        assert stdout == [["Stored 9 examples and set 5 lines aside."]]
    ingested_rows = (
        digits.read_ingested_examples(spark, str(tmp_path))
        .filter("folder = 'test'")
        .orderBy("label")
        .collect()
    )
    assert [row.features for row in ingested_rows] == [
        [1, 0, 0],
        [0, 1, 0.2],
        [0, 0, 2],
    ]
    assert {path.name for path in tmp_path.glob("*/status=good/folder=*")} == {
        "folder=train",
        "folder=test",
    }


def test_fails_if_output_folder_exists(refused, folders):
    original_lines = read_output_lines(folders / "output")
    assert "already exists" in refused(
        "train", folders / "train", folders / "test", folders / "output", *SHAPE_ARGS
    )
    assert "already exists" in refused(
        "score", folders / "model", folders / "test", folders / "output", *SHAPE_ARGS
    )
    assert read_output_lines(folders / "output") == original_lines


def test_strict_mode_fails_on_invalid_line_without_writing_output(
    run, refused, folders, tmp_path
):
    for args in (
        ["train", folders / "test", folders / "train", tmp_path / "output"],
        ["score", folders / "model", folders / "train", tmp_path / "output"],
        ["evaluate", folders / "model", folders / "train"],
        ["ingest", folders / "train", tmp_path / "output"],
    ):
        assert "bad line" in refused(*args, "--strict", *SHAPE_ARGS)
    assert not any(tmp_path.iterdir())
    stdout = run("ingest", folders / "test", tmp_path, "--strict", *SHAPE_ARGS)
    assert stdout == [["Stored 3 examples and set 0 lines aside."]]


def test_train_requires_valid_training_data_but_allows_empty_test_set(
    run, refused, folders
):
    assert "no usable training row" in refused(
        "train", folders / "junk", folders / "test", *SHAPE_ARGS
    )
    stdout = run(
        "train",
        folders / "train",
        folders / "none",
        "--hidden",
        "--max-iterations",
        "1",
        *SHAPE_ARGS,
    )
    assert ["Error rate on 0 test lines: None. Accuracy: None."] in stdout


def test_queries_can_be_listed_and_saved(spark, run, awkward_dir, tmp_path):
    assert [line.partition(":")[0] for (line,) in run("queries")] == list(all_queries())
    run("query", "check_model_sizes", awkward_dir, "--output", tmp_path / "sizes")
    assert ("gauge_base", 37, 37, "sound") in spark.read.parquet(
        str(tmp_path / "sizes")
    ).collect()


def test_query_prints_saved_path_and_does_not_overwrite(
    run, refused, awkward_dir, tmp_path
):
    args = ["query", "hidden_layer_features", awkward_dir, "--save-to", tmp_path]
    assert run(*args)[-1] == [f"Saved {tmp_path}/hidden-features"]
    assert "already exists" in refused(*args)
