"""Test that the L-BFGS queries train successfully and report metrics consistent with their returned weights."""

import numpy as np
import pytest

from layerloom.plans import digit_files_sql, models_sql, preparation_sql
from layerloom.sources.models import load_network, load_weight_tables
from tests import brute_force as plain
from tests.comparing import run_sql

QUERIES = """
    digit_train_and_test digit_train_and_save_predictions train_deep_network train_without_hidden_layer
    train_from_given_weights continue_training_on_new_data train_head_on_hidden_features distill_model
    train_autoencoder train_on_sparse_vectors train_from_random_weights train_multilabel train_restart_after_stop
    train_to_tolerance search_topologies cross_validate best_of_random_starts train_with_validation_curve
    train_per_site stream_continue_training stream_score_with_live_model digit_train_with_ml_stages
    fine_tune_per_site digit_continue_from_saved_model retrain_and_promote_site_models
    class_probabilities_from_hidden_layer
""".split()


@pytest.fixture(scope="module")
def saved(tmp_path_factory):
    """Return the root output directory, which holds one subdirectory per query."""
    return tmp_path_factory.mktemp("saved")


@pytest.fixture(scope="module")
def result(start_query, sample_dir, saved):
    """Return a function that gets a query's rows, sorted by the first column."""
    futures = {name: start_query(name, sample_dir, saved / name) for name in QUERIES}
    return lambda name: sorted(
        futures[name].result().to_pylist(), key=lambda row: next(iter(row.values()))
    )


@pytest.fixture(scope="module")
def saved_by(result, saved):
    """Return a function that gets the path of the single artifact saved by a query."""

    def get_artifact_path(name):
        result(name)
        (path,) = (saved / name).iterdir()
        return str(path)

    return get_artifact_path


@pytest.fixture(scope="module")
def pictures(sample_dir):
    return plain.pictures(sample_dir)


@pytest.fixture(scope="module")
def digits(pictures):
    return plain.split(plain.labelled(pictures))


@pytest.fixture(scope="module")
def response(sample_dir):
    return plain.split(plain.load_task_examples(sample_dir, "response", 6, 3))


@pytest.fixture(scope="module")
def tags(sample_dir):
    return plain.split(plain.load_task_examples(sample_dir, "tags", 12, 5))


@pytest.fixture(scope="module")
def gauge(sample_dir):
    return plain.split(plain.load_task_examples(sample_dir, "gauge", 4, 1))[0]


@pytest.fixture(scope="module")
def lines(sample_dir):
    return plain.split(
        run_sql(digit_files_sql.INGEST_DIGIT_FILES, sample_dir)
        .sort_by("line_id")
        .to_pylist()
    )


@pytest.fixture(scope="module")
def scans(sample_dir):
    return run_sql(preparation_sql.PAIR_FEATURES_WITH_TARGETS, sample_dir).to_pylist()


def assert_metrics_match_reference(row, topology, train, test=None):
    assert row.get("topology", topology) == topology
    assert row["train_rows"] == len(train)
    assert row["train_loss"] == pytest.approx(
        plain.loss(topology, row["weights"], train), rel=1e-9
    )
    if test:
        assert row.get("test_rows", len(test)) == len(test)
        assert row["test_error"] == pytest.approx(
            plain.mean_error(topology, row["weights"], test), rel=1e-9
        )


def assert_lowest_metric_selected(rows, metric):
    best = min(rows, key=lambda row: row[metric])
    assert [row for row in rows if row["chosen"]] == [best]
    return best


def test_digit_job_reaches_low_error(result, lines, sample_dir):
    (row,) = result("digit_train_and_test")
    assert [row["train_rows"], row["test_rows"]] == [len(split) for split in lines]
    assert row["bad_lines"] == len(plain.table(sample_dir, "digit_lines")) - sum(
        map(len, lines)
    )
    assert (
        row["iterations"] <= 50
        and row["train_loss"] < 0.05
        and row["error_rate"] < 0.25
    )


def test_ml_pipeline_reaches_low_error(result, lines):
    (row,) = result("digit_train_with_ml_stages")
    assert (
        row["train_rows"] == len(lines[0])
        and row["train_loss"] < 0.05
        and row["error_rate"] < 0.25
    )


def test_digit_job_scores_every_valid_test_line(result, lines):
    rows = result("digit_train_and_save_predictions")
    assert [(row["line_id"], row["target"]) for row in rows] == [
        (line["line_id"], line["target"]) for line in lines[1]
    ]
    for row in rows:
        assert row["squared_error"] == pytest.approx(
            (np.subtract(row["prediction"], row["target"]) ** 2).sum()
        )
    assert (
        np.mean([np.argmax(row["prediction"]) == row["label"] for row in rows]) > 0.85
    )


@pytest.mark.parametrize(
    "name, topology",
    [
        ("train_deep_network", [784, 32, 16, 10]),
        ("train_without_hidden_layer", [784, 10]),
        ("train_from_given_weights", [784, 32, 10]),
        ("continue_training_on_new_data", [784, 100, 10]),
    ],
)
def test_digit_networks_reach_low_error_across_depths(result, digits, name, topology):
    (row,) = result(name)
    assert_metrics_match_reference(row, topology, *digits)
    assert row["train_loss"] < 0.1 and row["test_error"] < 0.35


def test_training_starts_from_initial_weights(result, digits, sample_dir):
    (row,) = result("train_from_given_weights")
    assert row["start_loss"] == pytest.approx(
        plain.loss(*plain.model(sample_dir, "digits_start"), digits[0])
    )


def test_continued_training_improves_saved_model(result, digits, sample_dir):
    (row,), saved_model = result("continue_training_on_new_data"), plain.model(
        sample_dir, "digits_main"
    )
    assert row["start_loss"] == pytest.approx(plain.loss(*saved_model, digits[0]))
    assert row["start_test_error"] == pytest.approx(
        plain.mean_error(*saved_model, digits[1])
    )
    assert row["iterations"] <= 20 and row["test_error"] < 0.7 * row["start_test_error"]


def test_new_head_trains_on_frozen_features(result, digits, sample_dir):
    (row,), (_, weights) = result("train_head_on_hidden_features"), plain.model(
        sample_dir, "digits_main"
    )
    hidden_splits = [
        plain.add_predictions([784, 100], weights, split, "features")
        for split in digits
    ]
    assert_metrics_match_reference(row, [100, 10], *hidden_splits)
    assert row["train_loss"] < 0.11 and row["test_error"] < 0.35


def test_frozen_layer_and_new_head_are_saved_as_one_model(
    spark, result, saved_by, sample_dir
):
    (row,), (topology, weights) = result("train_head_on_hidden_features"), plain.model(
        sample_dir, "digits_main"
    )
    network = load_network(spark, saved_by("train_head_on_hidden_features"))
    assert (list(network.topology), list(network.weights)) == (
        topology,
        [*weights[: 785 * 100], *row["weights"]],
    )


def test_distilled_model_approximates_teacher(result, pictures, sample_dir):
    (row,) = result("distill_model")
    train, test = plain.split(
        plain.add_predictions(
            *plain.model(sample_dir, "digits_main"), pictures, "target"
        )
    )
    assert_metrics_match_reference(row, [784, 16, 10], train, test)
    assert row["test_error"] < 0.2 * plain.mean_baseline_error(train, test)


def test_autoencoder_compresses_images(result, pictures):
    rows = result("train_autoencoder")
    valid = {
        p["image_id"]: {**p, "target": p["features"]}
        for p in pictures
        if all(0 <= v <= 255 for v in p["pixels"])
    }
    assert [row["image_id"] for row in rows] == sorted(valid)
    held_out_error = np.mean(
        [row["reconstruction_error"] for row in plain.split(rows)[1]]
    )
    assert held_out_error < 0.6 * plain.mean_baseline_error(
        *plain.split(valid.values())
    )
    for duplicates in plain.group_rows_by(
        rows, lambda row: tuple(valid[row["image_id"]]["pixels"])
    ).values():
        assert all(
            len(row["code"]) == 32 and row["code"] == duplicates[0]["code"]
            for row in duplicates
        )


def test_trains_on_mixed_sparse_and_dense_vectors(result, scans, sample_dir):
    (row,) = result("train_on_sparse_vectors")
    assert_metrics_match_reference(row, [784, 16, 10], scans)
    vectors = {
        scan["scan_id"]: scan["vec"] for scan in plain.table(sample_dir, "scan_feed")
    }
    assert row["sparse_rows"] == sum(
        vectors[scan["scan_id"]]["indices"] is not None for scan in scans
    )
    assert row["train_loss"] < 0.1


def test_regression_outperforms_mean_baseline(result, response):
    (row,) = result("train_from_random_weights")
    assert_metrics_match_reference(row, [6, 16, 3], *response)
    assert row["test_error"] < 0.2 * plain.mean_baseline_error(*response)


def test_multilabel_model_predicts_tags_for_held_out_rows(result, tags):
    rows = result("train_multilabel")
    targets = {row["example_id"]: row["target"] for row in tags[1]}
    assert [row["example_id"] for row in rows] == sorted(targets)
    for row in rows:
        assert row["predicted_tags"] == [
            tag for tag, score in enumerate(row["prediction"]) if score >= 0.5
        ]
        residuals = np.subtract(row["prediction"], targets[row["example_id"]])
        assert row["squared_error"] == pytest.approx(residuals @ residuals)
    assert np.mean(
        [row["squared_error"] for row in rows]
    ) < 0.9 * plain.mean_baseline_error(*tags)


def test_each_training_round_resumes_from_previous_round(result, response, sample_dir):
    rows = result("train_restart_after_stop")
    losses = [plain.loss(*plain.model(sample_dir, "response_start"), response[0])]
    for round_no, row in zip([1, 2, 3], rows, strict=True):
        assert_metrics_match_reference(row, [6, 12, 3], response[0])
        assert row["round_no"] == round_no and row["iterations"] <= 15
        assert (
            row["train_loss"]
            <= row["start_loss"]
            == pytest.approx(losses[-1], rel=1e-12)
        )
        losses.append(row["train_loss"])
    assert losses[-1] < losses[0] / 2


def test_tighter_tolerance_runs_more_iterations_and_lowers_loss(result, gauge):
    loose, tight = result("train_to_tolerance")
    for row in (loose, tight):
        assert_metrics_match_reference(row, [4, 4, 1], gauge)
        assert row["converged"] or row["iterations"] == 60
    assert (
        loose["iterations"] < tight["iterations"]
        and tight["train_loss"] < loose["train_loss"]
    )
    assert tight["train_loss"] < 0.85 * plain.mean_baseline_error(gauge, gauge) / 2


def test_topology_search_selects_lowest_test_error(result, response):
    rows = result("search_topologies")
    for row, topology in zip(
        rows, [[6, 3], [6, 4, 3], [6, 16, 3], [6, 16, 8, 3]], strict=True
    ):
        assert_metrics_match_reference(row, topology, *response)
    assert assert_lowest_metric_selected(rows, "test_error")[
        "test_error"
    ] < 0.2 * plain.mean_baseline_error(*response)


def test_cross_validation_holds_out_each_fold(result, response):
    rows = result("cross_validate")
    examples = response[0] + response[1]
    assert [row["fold"] for row in rows] == [0, 1, 2]
    for row in rows:
        train, test = plain.group_rows_by(
            examples, lambda example: example["example_id"] % 3 == row["fold"]
        ).values()
        assert_metrics_match_reference(row, [6, 8, 3], train, test)
        assert row["test_error"] < 0.75 * plain.mean_baseline_error(train, test)


def test_best_random_initialization_solves_xor(result, sample_dir):
    rows, (train, _) = result("best_of_random_starts"), plain.split(
        plain.load_task_examples(sample_dir, "xor", 2, 1)
    )
    assert len({row["start_loss"] for row in rows}) == 4
    for row in rows:
        assert_metrics_match_reference(row, [2, 5, 1], train)
    assert assert_lowest_metric_selected(rows, "train_loss")["train_loss"] < 0.03


def test_validation_curve_tracks_single_training_run(result, tags, sample_dir):
    rows, (topology, initial_weights) = result(
        "train_with_validation_curve"
    ), plain.model(sample_dir, "tags_start")
    assert [row["iteration"] for row in rows] == list(range(0, 51, 5)) and rows[0][
        "weights"
    ] == list(initial_weights)
    for row in rows:
        assert_metrics_match_reference(row, topology, *tags)
    losses = [row["train_loss"] for row in rows]
    assert losses == sorted(losses, reverse=True) and losses[-1] < losses[0] / 2
    assert_lowest_metric_selected(rows, "test_error")


def test_trains_one_model_per_site(result, gauge):
    rows = result("train_per_site")
    by_site = plain.group_rows_by(gauge, lambda row: row["site_id"])
    assert [row["site_id"] for row in rows] == list(by_site)
    for row in rows:
        assert_metrics_match_reference(row, [4, 4, 1], by_site[row["site_id"]])
    baseline_loss = sum(
        len(group) * plain.mean_baseline_error(group, group) / 2
        for group in by_site.values()
    )
    assert (
        sum(row["train_rows"] * row["train_loss"] for row in rows)
        < 0.05 * baseline_loss
    )


def test_streaming_training_reduces_loss(result, digits, sample_dir):
    (row,), (topology, initial_weights) = result(
        "stream_continue_training"
    ), plain.model(sample_dir, "digits_small")
    assert (row["train_rows"], row["batches"]) == (len(digits[0]), 3)
    assert row["start_loss"] == pytest.approx(
        plain.loss(topology, initial_weights, digits[0])
    )
    assert row["final_loss"] == pytest.approx(
        plain.loss(topology, row["weights"], digits[0])
    )
    assert row["final_loss"] < 0.9 * row["start_loss"]


def test_live_model_outperforms_initial_model(result, scans, sample_dir):
    rows = result("stream_score_with_live_model")
    scored = {row["scan_id"]: row for row in rows}
    by_version = plain.group_rows_by(
        scans, lambda scan: scored[scan["scan_id"]]["model_version"]
    )
    assert len(scored) == len(rows) and list(by_version) == [0, 1, 2]

    def compute_live_and_frozen_errors(batch):
        live = np.mean(
            [
                sum(
                    np.subtract(scored[scan["scan_id"]]["prediction"], scan["target"])
                    ** 2
                )
                for scan in batch
            ]
        )
        return live, plain.mean_error(*plain.model(sample_dir, "digits_small"), batch)

    live_error, frozen_error = compute_live_and_frozen_errors(by_version[0])
    assert live_error == pytest.approx(frozen_error)
    live_error, frozen_error = compute_live_and_frozen_errors(by_version[2])
    assert live_error < frozen_error


@pytest.mark.parametrize(
    "name",
    """
    train_from_random_weights train_from_given_weights continue_training_on_new_data train_deep_network
    train_without_hidden_layer train_on_sparse_vectors distill_model search_topologies best_of_random_starts
    train_with_validation_curve digit_continue_from_saved_model
    """.split(),
)
def test_saved_model_matches_returned_or_selected_weights(
    spark, result, saved_by, name
):
    (row,) = (row for row in result(name) if row.get("chosen", True))
    assert list(load_network(spark, saved_by(name)).weights) == row["weights"]


def test_saved_multilabel_model_and_autoencoder_reproduce_outputs(
    spark, result, saved_by, tags, pictures
):
    for name, examples, key, layer, column in [
        ("train_multilabel", tags[1], "example_id", 2, "prediction"),
        ("train_autoencoder", pictures, "image_id", 1, "code"),
    ]:
        network, inputs = load_network(spark, saved_by(name)), {
            row[key]: row["features"] for row in examples
        }
        rows = result(name)
        outputs = plain.outputs(
            network.topology[: layer + 1],
            network.weights,
            [inputs[row[key]] for row in rows],
        )
        np.testing.assert_allclose([row[column] for row in rows], outputs, atol=1e-12)


@pytest.mark.parametrize("name", ["train_per_site", "fine_tune_per_site"])
def test_saved_site_models_match_returned_weights(spark, result, saved_by, name):
    loaded = (
        load_weight_tables(spark, ["site_id"], saved_by(name))
        .select("site_id", "weights")
        .collect()
    )
    assert sorted(loaded) == [(row["site_id"], row["weights"]) for row in result(name)]


def test_digit_job_improves_saved_model(result, lines, sample_dir):
    (row,), (topology, weights) = result(
        "digit_continue_from_saved_model"
    ), plain.model(sample_dir, "digits_deep")
    assert_metrics_match_reference(
        {**row, "test_error": row["error_rate"]}, topology, *lines
    )
    assert row["bad_lines"] == len(plain.table(sample_dir, "digit_lines")) - sum(
        map(len, lines)
    )
    assert row["start_loss"] == pytest.approx(plain.loss(topology, weights, lines[0]))
    assert row["start_error_rate"] == pytest.approx(
        plain.mean_error(topology, weights, lines[1])
    )
    assert row["train_loss"] < row["start_loss"] / 2 and row["error_rate"] < 0.3


def test_site_models_are_promoted_only_when_test_error_improves(result, sample_dir):
    flat_weights = {
        row["model_id"]: row["weights"]
        for row in run_sql(models_sql.ROLL_WEIGHTS, sample_dir).to_pylist()
    }
    versions = sorted(
        plain.table(sample_dir, "site_models"),
        key=lambda row: (row["saved_at"], row["model_id"]),
    )
    valid = (row for row in versions if row["model_id"] in flat_weights)
    current = {
        row["site_id"]: row["model_id"]
        for row in valid
        if (row["topology"][0], row["topology"][-1]) == (4, 1)
    }
    examples = plain.group_rows_by(
        plain.load_task_examples(sample_dir, "gauge", 4, 1), lambda row: row["site_id"]
    )
    rows = result("retrain_and_promote_site_models")
    train_sse = np.zeros(2)
    assert [(row["site_id"], row["model_id"]) for row in rows] == sorted(
        current.items()
    )
    for row in rows:
        weight_pair = flat_weights[row["model_id"]], row["candidate_weights"]
        train, test = plain.split(examples.get(row["site_id"], []))
        errors = [
            plain.mean_error(row["topology"], w, test) if test else None
            for w in weight_pair
        ]
        assert [row["train_rows"], row["test_rows"]] == [len(train), len(test)]
        assert [row["current_error"], row["candidate_error"]] == pytest.approx(errors)
        assert row["promoted"] == (bool(test) and errors[1] < errors[0] - 1e-9)
        assert row["published_weights"] == weight_pair[row["promoted"]] and (
            train or weight_pair[0] == weight_pair[1]
        )
        train_sse += [
            len(train) and len(train) * plain.mean_error(row["topology"], w, train)
            for w in weight_pair
        ]
    assert train_sse[1] < 0.2 * train_sse[0] and {row["promoted"] for row in rows} == {
        True,
        False,
    }


def test_class_probabilities_match_exact_solution(result, pictures, sample_dir):
    rows, pictures = result("class_probabilities_from_hidden_layer"), sorted(
        pictures, key=lambda row: row["image_id"]
    )
    expected = plain.class_probabilities(
        plain.model(sample_dir, "digits_main")[1], pictures
    )
    assert [list(row.values())[:3] for row in rows] == [
        [p["image_id"], p["folder"], p["label"]] for p in pictures
    ]
    np.testing.assert_allclose(
        [row["probabilities"] for row in rows], expected, atol=0.003
    )
    assert all(
        row["predicted_class"] == np.argmax(row["probabilities"]) for row in rows
    )
