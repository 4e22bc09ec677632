from math import nan
from types import SimpleNamespace

import pytest

from layerloom import Network
from layerloom.jobs import site_models
from layerloom.jobs.predictions import PredictionTable
from layerloom.plans.inputs import load_saved_network
from layerloom.session import overridden, apply_default_settings
from layerloom.sources.folders import VersionStore, shared_root, work_folder
from layerloom.sources.keyed_table import KeyedTable
from layerloom.sources.models import FLAT_MODEL_SCHEMA, load_network, save_network
from layerloom.sources.tables import read_table

ENTRY_SCHEMA = "key int, at int, value string"


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    assert work_folder(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))
    assert work_folder(spark, "x") != work_folder(spark, "x")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(mock_spark)


def test_default_settings_preserve_user_config(spark):
    with overridden(spark, {"spark.sql.files.openCostInBytes": "8m"}):
        assert (
            apply_default_settings(spark).conf.get("spark.sql.files.openCostInBytes")
            == "8m"
        )


def test_version_is_visible_only_after_commit(spark, tmp_path):
    store = VersionStore(spark, str(tmp_path))
    with pytest.raises(InterruptedError), store.writing() as path:
        spark.range(5).write.parquet(path)
        raise InterruptedError
    assert store.latest() is None

    with store.writing() as path:
        spark.range(1).write.parquet(path)
    assert store.latest() == (1, path) and store.read_all("id bigint").collect() == [
        (0,)
    ]
    with pytest.raises(ValueError, match="does not follow"), store.writing(1):
        pass


@pytest.mark.parametrize("rewrite_bytes, stores_changes", [(10**9, False), (0, True)])
def test_upserts_are_idempotent_and_order_independent(
    spark, tmp_path, rewrite_bytes, stores_changes
):
    table = KeyedTable(
        spark, str(tmp_path), ENTRY_SCHEMA, ["key"], ["at"], rewrite_bytes
    )
    assert table.read().collect() == []
    bulk_rows = [(key, 0, f"bulk {key}") for key in range(1, 300)]
    late_rows = [(1, 1, "late"), (0, 1, "added")]
    for batch in (bulk_rows, [(1, 5, "newest"), (1, 3, "older")], late_rows, late_rows):
        table.upsert(spark.createDataFrame(batch, ENTRY_SCHEMA))
    assert sorted(table.read().collect()) == [
        (0, 1, "added"),
        (1, 5, "newest"),
        *bulk_rows[1:],
    ]
    assert any(tmp_path.glob("*/changes")) == stores_changes


def test_table_instance_expires_only_its_own_superseded_snapshots(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), ENTRY_SCHEMA, ["key"], ["at"]).upsert(
        spark.createDataFrame([(0, 0, "older")], ENTRY_SCHEMA)
    )
    table = KeyedTable(
        spark, str(tmp_path), ENTRY_SCHEMA, ["key"], ["at"], keep_snapshots=2
    )
    for timestamp in range(4):
        table.upsert(spark.createDataFrame([(1, timestamp, "new")], ENTRY_SCHEMA))
    assert sorted(table.read().collect()) == [(0, 0, "older"), (1, 3, "new")]
    assert sorted(int(version_dir.name[:9]) for version_dir in tmp_path.iterdir()) == [
        1,
        4,
        5,
    ]


def test_saved_network_round_trips_and_is_never_overwritten(spark, tmp_path):
    network = Network.random([3, 4, 2], 1)
    path = str(tmp_path / "model")
    save_network(spark, network, path)
    with pytest.raises(Exception, match="already exists"):
        save_network(spark, Network.random([3, 2], 2), path)
    loaded = load_network(spark, path)
    assert (loaded.topology, list(loaded.weights)) == (
        network.topology,
        list(network.weights),
    )


def test_load_rejects_invalid_missing_and_ambiguous_models(spark, tmp_path):
    rows = [
        ("short", [1, 1], [0.5]),
        ("nan", [1, 1], [0.5, nan]),
        ("gap", [1, 1], [None, 0.5]),
        ("flat", [1], []),
    ]
    spark.createDataFrame(rows, FLAT_MODEL_SCHEMA).write.parquet(
        path := str(tmp_path / "models")
    )
    errors = {
        "short": "needs 2",
        "nan": "not finite",
        "gap": "not finite",
        "flat": "two or more",
        "x": "no model",
    }
    for name, expected_error in [*errors.items(), (None, "more than one")]:
        with pytest.raises((ValueError, LookupError), match=expected_error):
            load_network(spark, path, name)


def test_publish_is_idempotent_and_order_independent(spark, awkward_dir, tmp_path):
    versions_df = read_table(spark, awkward_dir, "site_models")
    weights_df = read_table(spark, awkward_dir, "site_weights")
    early_df = versions_df.filter("model_id < 8")
    late_df = versions_df.filter("model_id >= 8")
    tables = []
    for name, batches in {
        "at once": [versions_df],
        "piecemeal": [late_df, early_df, late_df],
    }.items():
        for batch_df in batches:
            site_models.publish(batch_df, weights_df, str(tmp_path / name))
        tables.append(
            sorted(
                site_models.current_models(spark, str(tmp_path / name)).read().collect()
            )
        )
    assert len(tables[0]) == 3 and tables[0] == tables[1]


def test_backfill_is_idempotent_after_interruption(spark, awkward_dir, tmp_path):
    table = PredictionTable(spark, str(tmp_path))
    network = load_saved_network(spark, awkward_dir, "digits_direct")

    def run_backfill(scored_by):
        table.adopt_log(read_table(spark, awkward_dir, "prediction_log"))
        table.backfill(
            read_table(spark, awkward_dir, "digit_images"), network, scored_by
        )
        return sorted(table.read().collect())

    expected = run_backfill("first")
    (max(tmp_path.iterdir()) / "_FINISHED").unlink()
    assert (
        table.read().count() < len(expected) == len({row.image_id for row in expected})
    )
    assert run_backfill("first") == expected
    assert run_backfill("second") == expected
