"""Test physical plan properties that matter at scale but are not visible in results on small datasets."""

import re

import pytest

from layerloom.plans.catalog import all_queries


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    """Return a function that gets a query's physical plan as an operator tree and operator details."""

    def explain_query(name):
        all_queries()[name](spark, awkward_dir).explain("formatted")
        return capsys.readouterr().out.split("\n\n", 1)

    return explain_query


@pytest.mark.parametrize(
    "name",
    [
        "predict_images",
        "affine_and_sigmoid_layer",
        "all_layer_activations",
        "ensemble_predict",
        "backprop_deltas",
    ],
)
def test_scoring_evaluates_udf_once_without_shuffle(plan_of, name):
    tree, _ = plan_of(name)
    assert "Exchange" not in tree and tree.count("EvalPython") == 1


@pytest.mark.parametrize(
    "name",
    [
        "confusion_matrix",
        "reject_threshold_curve",
        "daily_error_trend",
        "worst_examples_per_class",
        "compare_with_logged_runs",
        "batch_gradient",
        "gradient_norms_by_layer",
        "hidden_unit_statistics",
        "hidden_unit_correlation",
        "pixel_saliency",
    ],
)
def test_reports_scan_images_once_without_shuffling_pixels(plan_of, name):
    tree, details = plan_of(name)
    assert (
        len(re.findall("ArrowEvalPython|MapInArrow", tree))
        == len(re.findall("ReadSchema: .*pixels", details))
        == 1
    )
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", tree)
    assert not re.search(r"Exchange\nInput .*pixels", details)


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    _, details = plan_of("batch_gradient")
    assert re.search(r"PushedFilters: .*EqualTo\(folder,train\)", details)
    assert "ReadSchema: struct<folder:string,pixels:array<double>,label:int>" in details


def test_logged_predictions_are_evaluated_without_reading_pixels(plan_of):
    assert "pixels" not in plan_of("per_class_metrics")[1]


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert re.search(
        r"row_number\(\), 20, Partial", plan_of("worst_examples_per_class")[1]
    )


def test_site_models_are_not_joined_to_each_example(plan_of):
    tree, details = plan_of("score_with_site_models")
    assert not re.search(r"(?<!Broadcast)Exchange", tree) and not re.search(
        r"keys \[.*model_id", details
    )


def test_range_partitioned_scores_are_not_reshuffled(plan_of):
    assert not re.search(r"hashpartitioning\(.*slice", plan_of("per_class_auc")[1])
