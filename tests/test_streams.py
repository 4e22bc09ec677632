"""Streaming results match batch results regardless of arrival order, with a crash and restart after each delivery."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import isnotnull

from layerloom import Network
from layerloom.plans import streams_sql
from layerloom.plans.inputs import load_saved_network
from layerloom.session import overridden
from layerloom.sources.digit_lines import LineFormat
from layerloom.sources.folders import shared_root
from layerloom.sources.tables import SCHEMAS, read_table, stream_parquet, stream_table
from layerloom.sources.text import stream_lines
from layerloom.streaming import learning, monitoring, scoring
from layerloom.streaming.sinks import await_backlog, running, state_partitions
from layerloom.training.fitting import train
from tests import brute_force as plain
from tests.awkward_tables import timestamp_at_hour
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture(autouse=True)
def two_state_partitions(spark):
    with overridden(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture(scope="module")
def network(spark, awkward_dir):
    return load_saved_network(spark, awkward_dir, "digits_main")


@pytest.fixture
def inbox(tmp_path):
    return str(tmp_path / "inbox")


@pytest.fixture
def job(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def deliveries(awkward_dir, inbox):
    """Copy table files into the input directory in two steps so that duplicates and late rows span micro-batches."""

    def deliver(*table_names):
        for step in range(2):
            for offset, table_name in enumerate(table_names):
                Path(inbox, f"{table_name}.parquet").mkdir(parents=True, exist_ok=True)
                for part in [[2], [0, 1]][(step + offset) % 2]:
                    relative_path = f"{table_name}.parquet/part-{part}.parquet"
                    Path(inbox, relative_path).write_bytes(
                        Path(awkward_dir, relative_path).read_bytes()
                    )
            yield

    return deliver


def run_and_drop_last_commit(query, job_dir):
    """Wait for the query to finish, then delete its last commit to simulate a crash just before committing."""
    query.awaitTermination()
    last_commit = max(
        Path(job_dir, "checkpoint", "commits").glob("[0-9]*"),
        key=lambda path: int(path.name),
    )
    for file in last_commit.parent.glob(f"*{last_commit.name}*"):
        file.unlink()


def test_state_partition_count_matches_session_config(spark, awkward_dir, network, job):
    with overridden(spark, {"spark.sql.shuffle.partitions": "200"}):
        assert state_partitions(spark) == 200
    num_partitions = spark.sparkContext.defaultParallelism + 3
    with overridden(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
        scoring.score_scans(
            stream_table(spark, awkward_dir, "scan_feed"), network, job
        ).awaitTermination()
    assert (
        len(list(Path(job, "checkpoint", "state", "0").glob("[0-9]*")))
        == num_partitions
    )


def test_scoring_and_counting_run_concurrently_and_old_snapshots_expire(
    spark, inbox, job
):
    Path(inbox).mkdir()
    network = Network.random([2, 2], 1)
    lines_df = stream_lines(spark, inbox)
    scoring_query, counts_query = monitoring.score_and_count_classes(
        lines_df, network, job, "200 milliseconds", LineFormat(2, 2), 2
    )
    with running(scoring_query), running(counts_query):
        for part in range(4):
            Path(inbox, ".arriving").write_text("0\t255\t1\n")
            Path(inbox, ".arriving").rename(Path(inbox, f"{part}.tsv"))
            await_backlog(scoring_query)
            await_backlog(counts_query)
    assert [
        (row.label, row.n)
        for row in monitoring.read_class_counts(spark, f"{job}/tally").collect()
    ] == [(1, 4)]
    assert len(list(Path(job, "tally", "table").iterdir())) == 2


def test_lines_are_scored_or_quarantined_exactly_once(
    spark, awkward_dir, network, inbox, job
):
    Path(inbox).mkdir()
    lines = pq.read_table(f"{awkward_dir}/digit_lines.parquet")["line"].to_pylist()
    for part in range(2):
        Path(inbox, f"{part}.tsv").write_text(
            "".join(f"{line}\n" for line in lines[part::2]), "utf-8"
        )
        run_and_drop_last_commit(
            scoring.score_lines(stream_lines(spark, inbox), network, job), job
        )
        scored_df = scoring.scored_lines(spark, job, as_stream=True)
        run_and_drop_last_commit(
            monitoring.track_class_counts(scored_df, f"{job}-tally"), f"{job}-tally"
        )
    counts_df = monitoring.read_class_counts(spark, f"{job}-tally")
    assert_same_rows(
        counts_df.toArrow(), run_sql(streams_sql.STREAM_SCORE_DIGIT_FILES, awkward_dir)
    )
    quarantined_rows = scoring.read_quarantined_lines(spark, job).collect()
    assert scoring.scored_lines(spark, job).count() + len(quarantined_rows) == len(
        lines
    )
    assert {row.reason for row in quarantined_rows} == {
        "empty",
        "width",
        "pixel",
        "label",
    }


def test_scans_are_scored_or_quarantined_exactly_once(
    spark, awkward_dir, network, deliveries, inbox, job
):
    for _ in deliveries("scan_feed"):
        run_and_drop_last_commit(
            scoring.score_scans(stream_table(spark, inbox, "scan_feed"), network, job),
            job,
        )
    scored_df = scoring.read_scored_scans(spark, job)
    quarantined_df = scoring.read_quarantined_scans(spark, job)
    assert_same_rows(
        scored_df.toArrow(), run_sql(streams_sql.STREAM_SCORE_SCANS, awkward_dir)
    )
    delivered_ids = {row["scan_id"] for row in plain.table(awkward_dir, "scan_feed")}
    assert sorted(
        row.scan_id for row in scored_df.collect() + quarantined_df.collect()
    ) == sorted(delivered_ids)


@pytest.mark.parametrize("max_delay", [None, "10 days"])
def test_late_scans_are_counted_in_their_event_time_window(
    spark, awkward_dir, network, deliveries, inbox, job, max_delay
):
    for _ in deliveries("scan_feed"):
        scans_df = stream_table(spark, inbox, "scan_feed")
        run_and_drop_last_commit(
            monitoring.count_classes_hourly(
                scans_df, network, job, max_delay=max_delay
            ),
            job,
        )
    expected = run_sql(streams_sql.STREAM_HOURLY_CLASS_COUNTS, awkward_dir)
    assert_same_rows(monitoring.hourly_counts(spark, job).toArrow(), expected)


@pytest.mark.parametrize("max_delay", [None, "10 days"])
def test_scans_and_labels_join_regardless_of_arrival_order(
    spark, awkward_dir, network, deliveries, inbox, job, max_delay
):
    for _ in deliveries("scan_feed", "scan_labels"):
        scans_df = stream_table(spark, inbox, "scan_feed")
        labels_df = stream_table(spark, inbox, "scan_labels")
        run_and_drop_last_commit(
            scoring.score_labelled_scans(
                scans_df, labels_df, network, job, max_delay=max_delay
            ),
            job,
        )
    expected = run_sql(streams_sql.STREAM_PAIR_SCANS_WITH_LABELS, awkward_dir)
    assert_same_rows(scoring.read_labelled_pairs(spark, job).toArrow(), expected)


def test_daily_errors_count_each_entry_once_without_leaking_rdd_checkpoints(
    spark, awkward_dir, deliveries, inbox, job
):
    images_df = read_table(spark, awkward_dir, "digit_images")
    checkpoints_before = set(Path(shared_root(spark)).glob("*/rdd-*"))
    for _ in deliveries("prediction_log"):
        run_and_drop_last_commit(
            monitoring.track_daily_errors(
                stream_table(spark, inbox, "prediction_log"), images_df, job
            ),
            job,
        )
    expected = run_sql(streams_sql.STREAM_RUNNING_ERROR, awkward_dir)
    assert_same_rows(monitoring.daily_errors(spark, job).toArrow(), expected)
    assert set(Path(shared_root(spark)).glob("*/rdd-*")) == checkpoints_before


def test_upsert_does_not_overwrite_newer_prediction_with_late_arrival(
    spark, awkward_dir, deliveries, inbox, job
):
    for _ in deliveries("prediction_log"):
        run_and_drop_last_commit(
            monitoring.upsert_latest_predictions(
                stream_table(spark, inbox, "prediction_log"), job
            ),
            job,
        )
    expected = run_sql(streams_sql.STREAM_UPSERT_LATEST_PREDICTIONS, awkward_dir)
    assert_same_rows(monitoring.latest_predictions(spark, job).toArrow(), expected)


def test_incremental_training_applies_each_batch_once_and_skips_empty_batches(
    spark, inbox, job
):
    schema = "features array<double>, target array<double>"
    initial_network = Network.random([2, 2, 1], 1)
    valid_rows = [([0.0, 1.0], [0.9]), ([1.0, 0.0], [0.2])]
    for rows in (valid_rows, [(None, [0.5])], valid_rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(
            inbox
        )
        examples_df = stream_parquet(spark, inbox, schema).filter(isnotnull("features"))
        run_and_drop_last_commit(
            learning.train_incrementally(
                examples_df, initial_network, job, max_iterations=1
            ),
            job,
        )

    expected = initial_network
    for _ in range(2):
        expected = train(
            spark.createDataFrame(valid_rows, schema), start=expected, max_iterations=1
        ).network
    history = learning.model_history(spark, job)
    assert sorted(history.read().select("version", "train_rows").collect()) == [
        (1, 2),
        (3, 2),
    ]
    assert history.latest(initial_network)[1].weights == pytest.approx(expected.weights)


@pytest.mark.parametrize("max_delay", [None, "10 days"])
def test_streaming_training_uses_latest_label_for_each_scan(
    spark, inbox, job, max_delay
):
    initial_network = Network.random([2, 3], 1)
    event_times = {
        1: timestamp_at_hour(0),
        2: timestamp_at_hour(5),
        3: timestamp_at_hour(0),
        4: None,
    }
    scans = [
        (scan_id, 0, event_time, timestamp_at_hour(6), (2, None, [scan_id / 4, 1.0]))
        for scan_id, event_time in event_times.items()
    ]
    labels = [
        (1, 0, timestamp_at_hour(30)),
        (2, 1, timestamp_at_hour(4)),
        (3, 2, timestamp_at_hour(1)),
        (3, 1, timestamp_at_hour(2)),
        (4, 2, timestamp_at_hour(1)),
    ]
    for table_name, rows in {"scan_feed": scans, "scan_labels": labels}.items():
        spark.createDataFrame(rows, SCHEMAS[table_name]).coalesce(1).write.parquet(
            f"{inbox}/{table_name}.parquet"
        )
    streams = (
        stream_table(spark, inbox, table_name)
        for table_name in ("scan_feed", "scan_labels")
    )
    learning.train_on_labelled_scans(
        *streams, initial_network, job, max_delay=max_delay
    ).awaitTermination()

    latest_labels = {1: 0, 2: 1, 3: 1} | ({} if max_delay else {4: 2})
    examples = [
        {"features": [scan_id / 4, 1.0], "target": np.eye(3)[label]}
        for scan_id, label in latest_labels.items()
    ]
    (version,) = learning.model_history(spark, job).read().collect()
    assert version.train_rows == len(latest_labels)
    assert version.start_loss == pytest.approx(
        plain.loss(initial_network.topology, initial_network.weights, examples)
    )


def test_streaming_scoring_loads_new_model_versions_without_rescoring(
    spark, awkward_dir, deliveries, inbox, job
):
    initial_network = load_saved_network(spark, awkward_dir, "digits_direct")
    trainer_dir = f"{job}-trainer"
    history = learning.model_history(spark, trainer_dir)
    for _ in deliveries("scan_feed"):
        scans_df = stream_table(spark, inbox, "scan_feed")
        labels_df = stream_table(spark, awkward_dir, "scan_labels")
        run_and_drop_last_commit(
            learning.score_with_latest_model(scans_df, history, initial_network, job),
            job,
        )
        run_and_drop_last_commit(
            learning.train_on_labelled_scans(
                scans_df, labels_df, initial_network, trainer_dir
            ),
            trainer_dir,
        )

    weights_by_version = {
        0: initial_network.weights,
        **{row.version: row.weights for row in history.read().collect()},
    }
    valid_scans = run_sql(
        f"WITH {streams_sql.SCANS} SELECT id, features FROM examples ORDER BY id",
        awkward_dir,
    ).to_pylist()
    predictions = sorted(learning.read_live_predictions(spark, job).collect())
    assert sorted(weights_by_version) == [0, 1, 2] and {
        row.model_version for row in predictions
    } == {0, 1}
    for row, scan in zip(predictions, valid_scans, strict=True):
        (expected,) = plain.outputs(
            initial_network.topology,
            weights_by_version[row.model_version],
            [scan["features"]],
        )
        assert (row.scan_id, row.prediction) == (scan["id"], pytest.approx(expected))
