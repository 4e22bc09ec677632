"""Tests for adversarial image perturbations and for training queries on edge-case data."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tests import brute_force as plain

# One query per training input code path, mapped to a loader for its eligible rows.
TRAINING_ROW_LOADERS = {
    "train_without_hidden_layer": lambda data_dir: plain.labelled(
        plain.pictures(data_dir)
    ),
    "train_restart_after_stop": lambda data_dir: plain.load_task_examples(
        data_dir, "response", 6, 3
    ),
    "train_with_validation_curve": lambda data_dir: plain.load_task_examples(
        data_dir, "tags", 12, 5
    ),
}
OTHER_QUERIES = [
    "digit_continue_from_saved_model",
    "train_on_sparse_vectors",
    "retrain_and_promote_site_models",
]


@pytest.fixture(scope="module")
def results(start_query, awkward_dir):
    names = [
        *TRAINING_ROW_LOADERS,
        *OTHER_QUERIES,
        "class_probabilities_from_hidden_layer",
        "adversarial_error",
    ]
    return {name: start_query(name, awkward_dir) for name in names}


@pytest.mark.parametrize("name", [*TRAINING_ROW_LOADERS, *OTHER_QUERIES])
def test_training_handles_edge_case_rows(results, awkward_dir, name):
    table = results[name].result()
    flat_columns = [
        pc.list_flatten(column) if pa.types.is_list(column.type) else column
        for column in table.columns
    ]
    assert table.num_rows and all(
        np.isfinite(column.drop_null()).all() for column in flat_columns
    )
    if name in TRAINING_ROW_LOADERS:
        assert set(table["train_rows"].to_pylist()) == {
            len(plain.split(TRAINING_ROW_LOADERS[name](awkward_dir))[0])
        }


def test_class_probabilities_match_reference_on_small_edge_case_dataset(
    results, awkward_dir
):
    actual = (
        results["class_probabilities_from_hidden_layer"]
        .result()
        .sort_by("image_id")["probabilities"]
        .to_pylist()
    )
    images = sorted(plain.pictures(awkward_dir), key=lambda row: row["image_id"])
    expected = plain.class_probabilities(
        plain.model(awkward_dir, "digits_main")[1], images
    )
    np.testing.assert_allclose(actual, expected, atol=0.003)
    assert (np.equal(actual, 0) == (expected == 0)).all()


def test_adversarial_metrics_match_numerical_gradient_reference(results, awkward_dir):
    model = plain.model(awkward_dir, "digits_main")
    expected = {}
    for row in plain.labelled(plain.pictures(awkward_dir)):
        if not all(0 <= value <= 255 for value in row["pixels"]):
            continue
        complex_step_outputs = plain.outputs(
            *model, row["features"] + 1e-30j * np.eye(784)
        )
        signs = np.sign(((complex_step_outputs - row["target"]) ** 2).sum(axis=1).imag)
        perturbed = [
            np.clip(row["pixels"] + epsilon * signs, 0, 255) / 255
            for epsilon in (0, 4, 8, 16, 32)
        ]
        outputs = plain.outputs(*model, perturbed)
        correct = outputs.argmax(axis=1) == row["label"]
        for epsilon, output, is_correct in zip((0, 4, 8, 16, 32), outputs, correct):
            metrics = [
                ((output - row["target"]) ** 2).sum(),
                is_correct,
                correct[0] and not is_correct,
            ]
            expected.setdefault((epsilon, row["label"]), []).append(metrics)

    rows = results["adversarial_error"].result().to_pylist()
    assert len(rows) == len(expected)
    for epsilon, label, *metrics in map(dict.values, rows):
        errors, correct, attack_succeeded = np.transpose(expected[epsilon, label])
        assert metrics == pytest.approx(
            [len(errors), errors.mean(), correct.mean(), attack_succeeded.sum()]
        )
