from functools import partial
from math import nan

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from layerloom import PIXELS, Network
from layerloom.training import dataset
from layerloom.training.blocks import InvalidExamplesError
from layerloom.training.dataset import EvaluationRequest, TrainingSet
from layerloom.training.fitting import train
from layerloom.training.optimizers import constant_steps, lbfgs
from layerloom.training.resumable import train_in_stages
from layerloom.training.selection import try_folds, validation_curve
from layerloom.training.sites import SiteExamples, run_federated_averaging, fit_sites
from tests import brute_force

EXAMPLE_SCHEMA = "features array<double>, target array<double>"
XOR_EXAMPLES = [
    ([0.0, 0.0], [0.0]),
    ([0.0, 1.0], [1.0]),
    ([1.0, 0.0], [1.0]),
    ([1.0, 1.0], [0.0]),
]
INITIAL_NETWORK = Network.random([2, 5, 1], 42)


@pytest.fixture
def xor(spark):
    return spark.createDataFrame(XOR_EXAMPLES, EXAMPLE_SCHEMA).coalesce(2)


@pytest.fixture(scope="module")
def rows():
    """Return examples for seven sites, skewed so that site 0 has a third of the rows."""
    rng = np.random.default_rng(1)
    site_ids = [0] * 50 + [1, 2, 3] * 30 + [4] * 7 + [5, 5, -6]
    return [
        {
            "example_id": index,
            "site_id": site_id,
            "features": rng.normal(size=2).tolist(),
            "target": [rng.random()],
        }
        for index, site_id in enumerate(rng.permutation(site_ids).tolist())
    ]


def test_learns_xor_with_non_increasing_loss(xor):
    fit = train(xor, [5], seed=42, max_iterations=200)
    assert fit.network.outputs(
        np.array([features for features, _ in XOR_EXAMPLES])
    ).round().tolist() == [target for _, target in XOR_EXAMPLES]
    assert fit.losses == sorted(fit.losses, reverse=True)
    assert fit.converged


def test_initializing_from_seed_weights_or_network_is_equivalent(xor):
    init_options = [
        {"hidden": [5], "seed": 42},
        {"hidden": [5], "start": INITIAL_NETWORK.weights},
        {"hidden": [99], "start": INITIAL_NETWORK},
    ]
    first_fit, *other_fits = (
        train(xor, max_iterations=3, tolerance=1e-6, **kwargs)
        for kwargs in init_options
    )
    assert first_fit.iterations == 3 and not first_fit.converged
    for fit in other_fits:
        assert fit.network.weights.tolist() == first_fit.network.weights.tolist()


def test_zero_iterations_or_satisfied_tolerance_returns_initial_weights(xor):
    for stopping_criteria in ({"max_iterations": 0}, {"tolerance": 10.0}):
        assert (
            train(
                xor, start=INITIAL_NETWORK, **stopping_criteria
            ).network.weights.tolist()
            == INITIAL_NETWORK.weights.tolist()
        )


def test_unseeded_initializations_differ(xor):
    assert train(xor, max_iterations=0).loss != train(xor, max_iterations=0).loss


@pytest.mark.parametrize(
    "bad, complaint",
    [
        ((None, [0.0]), "missing or empty"),
        (([0.0, 0.0], []), "missing or empty"),
        (([0.0], [0.0, 0.0]), "unequal widths"),
        (([nan, 0.0], [0.0]), "not finite"),
        (([0.0, 0.0], [None]), "not finite"),
        (([0.0, 0.0], [1.01]), r"outside \[0, 1\]"),
    ],
)
@pytest.mark.parametrize("partitions", [1, 5])
def test_train_raises_on_single_invalid_example(spark, bad, complaint, partitions):
    examples_df = spark.createDataFrame(
        spark.sparkContext.parallelize([*XOR_EXAMPLES, bad], partitions), EXAMPLE_SCHEMA
    )
    with pytest.raises(InvalidExamplesError, match=complaint):
        train(examples_df)


@pytest.mark.parametrize("start", [None, INITIAL_NETWORK])
def test_train_raises_on_empty_input(xor, start):
    with pytest.raises(InvalidExamplesError, match="no usable training row"):
        train(xor.limit(0), start=start)


@pytest.mark.parametrize(
    "start, complaint",
    [([0.0] * 20, "needs 21 weights"), (Network.random([3, 1], 0), "not fit")],
)
def test_incompatible_initial_model_raises_without_leaking_cached_rdds(
    spark, xor, start, complaint
):
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    cached_before = set(get_cached_rdds())
    with pytest.raises(ValueError, match=complaint):
        train(xor, [5], start=start)
    assert set(get_cached_rdds()) <= cached_before


@pytest.mark.parametrize(
    "partitions, fetched_values", [(1, 10_000), (4, 10_000), (24, 10_000), (24, 1)]
)
def test_evaluation_is_independent_of_partitioning_and_aggregation_strategy(
    spark, rows, monkeypatch, partitions, fetched_values
):
    limits = {"_MIN_TASK_VALUES": 1, "_MAX_FETCHED_VALUES": fetched_values}
    for name, value in limits.items():
        monkeypatch.setattr(dataset, name, value)
    with TrainingSet(
        spark.createDataFrame(rows).repartition(partitions, "site_id"),
        group=col("site_id"),
    ) as training_set:
        assert training_set.tasks > 1
        results = training_set.evaluate(
            [
                EvaluationRequest(INITIAL_NETWORK),
                EvaluationRequest(INITIAL_NETWORK, [-6, 4]),
            ]
        )
    for result, selected_rows in zip(
        results, [rows, [row for row in rows if row["site_id"] in (-6, 4)]]
    ):
        assert result.rows == len(selected_rows)
        assert result.loss == pytest.approx(
            brute_force.loss(
                INITIAL_NETWORK.topology, INITIAL_NETWORK.weights, selected_rows
            ),
            abs=1e-14,
        )
        assert result.gradient == pytest.approx(
            brute_force.gradient(
                INITIAL_NETWORK.topology, INITIAL_NETWORK.weights, selected_rows
            ),
            abs=1e-14,
        )
        assert result.mean_input == pytest.approx(
            np.mean([row["features"] for row in selected_rows], axis=0)
        )


@pytest.mark.parametrize("waves, task_values", [(1, 2**27), (2, 2**27), (1, 2**13)])
def test_large_training_set_is_partitioned_evenly_across_cores(
    spark, monkeypatch, waves, task_values
):
    limits = {
        "_MIN_TASK_VALUES": 1,
        "_LONG_PASS_VALUES": 1,
        "_MAX_TASK_VALUES": task_values,
    }
    for name, value in limits.items():
        monkeypatch.setattr(dataset, name, value, raising=False)
    num_cores = spark.sparkContext.defaultParallelism
    examples_df = spark.range(0, 1200, numPartitions=waves * num_cores + 1).selectExpr(
        "id", "array(sin(id), cos(id)) AS features", "array(id / 1200) AS target"
    )
    with TrainingSet(examples_df, group=col("id")) as training_set:
        partitions = training_set._blocks.select("group").rdd.glom().collect()
        (result,) = training_set.evaluate([EvaluationRequest(INITIAL_NETWORK)])
    assert len(partitions) == training_set.tasks and training_set.tasks % num_cores == 0
    assert max(map(len, partitions)) <= 1.05 * 1200 / training_set.tasks and all(
        partition == sorted(partition) for partition in partitions
    )
    gradient = brute_force.gradient(
        INITIAL_NETWORK.topology, INITIAL_NETWORK.weights, examples_df.collect()
    )
    assert result.rows == 1200 and result.gradient == pytest.approx(gradient, abs=1e-14)


@pytest.mark.parametrize("value", [255.0, 256.0, -3.0, 127.5, 70_000.0, 0.1, 1e39])
def test_cached_blocks_preserve_precision(spark, value):
    network = Network([1, 1], [255 / value, 0.0])
    with TrainingSet(
        spark.createDataFrame([([value], [0.0])], ["pixels", "target"]), PIXELS
    ) as training_set:
        assert training_set.losses([EvaluationRequest(network)]) == pytest.approx(
            [(1 + np.exp(-1)) ** -2 / 2], abs=1e-15
        )


def test_fit_is_unaffected_by_cache_eviction(spark, xor):
    with TrainingSet(xor) as training_set:
        baseline_fit = training_set.fit(lbfgs(INITIAL_NETWORK, 3))
        uncached_fit = training_set.fit(
            lbfgs(INITIAL_NETWORK, 3, observe=lambda _: spark.catalog.clearCache())
        )
    assert uncached_fit.losses == baseline_fit.losses


def test_cross_validation_with_single_fold_returns_no_results(xor):
    assert try_folds(xor, lit(1), [2], seed=1) == {}


def test_validation_curve_repeats_last_model_after_early_convergence(xor):
    curve = validation_curve(
        xor, xor.limit(0), INITIAL_NETWORK, every=5, max_iterations=10, tolerance=10.0
    )
    assert [
        (iteration, trial.fit.network, trial.test_error)
        for iteration, trial in curve.items()
    ] == [(iteration, INITIAL_NETWORK, None) for iteration in (0, 5, 10)]


def test_staged_training_resume_ignores_partial_checkpoint_and_skips_completed_stages(
    xor, tmp_path
):
    def run_stages(examples_df, dir_name, num_stages):
        return sorted(
            train_in_stages(
                examples_df,
                INITIAL_NETWORK,
                str(tmp_path / dir_name),
                num_stages,
                max_iterations=2,
            ).collect()
        )

    expected = run_stages(xor, "straight", 3)
    run_stages(xor, "stopped", 2)
    first_stage_dir, second_stage_dir = sorted((tmp_path / "stopped").iterdir())
    (second_stage_dir / "_FINISHED").unlink()
    assert run_stages(xor, "stopped", 3) == expected

    paths = sorted((tmp_path / "stopped").rglob("*"))
    assert [path.name[8] for path in paths if path.is_dir()] == [
        "1",
        "2",
        "2",
        "3",
    ] and first_stage_dir in paths
    assert run_stages(xor.limit(0), "stopped", 3) == expected
    assert sorted((tmp_path / "stopped").rglob("*")) == paths


@pytest.mark.parametrize(
    "layout",
    [{}, {"max_site_values": 120}, {"max_site_values": 30, "sites_per_wave": 3}],
)
def test_single_task_and_distributed_site_training_match_reference(spark, rows, layout):
    optimizer = partial(constant_steps, steps=2, step_size=2.0)
    models = (
        fit_sites(spark.createDataFrame(rows), INITIAL_NETWORK, optimizer, **layout)
        .orderBy("site_id")
        .collect()
    )
    rows_by_site = brute_force.group_rows_by(rows, lambda row: row["site_id"])
    assert [(model.site_id, model.n) for model in models] == [
        (site_id, len(site_rows)) for site_id, site_rows in rows_by_site.items()
    ]
    for model, site_rows in zip(models, rows_by_site.values()):
        assert model.weights == pytest.approx(
            brute_force.run_gradient_descent(
                INITIAL_NETWORK.topology, INITIAL_NETWORK.weights, site_rows, 2, 2.0
            )
        )
        assert model.final_loss == pytest.approx(
            brute_force.loss(INITIAL_NETWORK.topology, model.weights, site_rows)
        )


def test_per_site_lbfgs_warm_start_matches_in_single_task_and_distributed_modes(
    spark, rows
):
    rows_by_site = brute_force.group_rows_by(rows, lambda row: row["site_id"])
    initial_networks = {
        site_id: Network.random([2, 2 + index % 2, 1], index)
        for index, site_id in enumerate(list(rows_by_site)[:-1])
    }
    models = [
        (site_id, list(network.topology), network.weights.tolist())
        for site_id, network in initial_networks.items()
    ]
    models = spark.createDataFrame(
        models, "site_id bigint, topology array<int>, weights array<double>"
    )
    results = []
    for layout in ({}, {"max_site_values": 3}):
        with SiteExamples(
            spark.createDataFrame(rows), INITIAL_NETWORK, **layout
        ) as examples:
            results.append(
                sorted(
                    examples.fit_each(
                        models, partial(lbfgs, max_iterations=4)
                    ).collect()
                )
            )
    for (site_id, network), single_task_model, distributed_model in zip(
        initial_networks.items(), *results, strict=True
    ):
        assert single_task_model.start_loss == pytest.approx(
            brute_force.loss(network.topology, network.weights, rows_by_site[site_id])
        )
        assert single_task_model.final_loss < single_task_model.start_loss
        assert distributed_model.weights == pytest.approx(
            single_task_model.weights, abs=1e-6
        )


def test_single_step_federated_averaging_matches_full_batch_step_with_large_site(
    spark, rows
):
    *_, (network, loss) = run_federated_averaging(
        spark.createDataFrame(rows), INITIAL_NETWORK, 1, 1, 2.0, max_site_values=120
    )
    assert network.weights == pytest.approx(
        brute_force.run_gradient_descent(
            INITIAL_NETWORK.topology, INITIAL_NETWORK.weights, rows, 1, 2.0
        )
    )
    assert loss == pytest.approx(
        brute_force.loss(INITIAL_NETWORK.topology, network.weights, rows)
    )


def test_site_training_raises_on_invalid_example(spark, rows):
    with pytest.raises(InvalidExamplesError):
        fit_sites(
            spark.createDataFrame(
                [*rows, {**rows[0], "features": [1.0], "target": [0.0, 0.0]}]
            ),
            INITIAL_NETWORK,
            lbfgs,
        )


@pytest.mark.parametrize("outlier", [1e9, 1e300])
def test_training_is_robust_to_single_extreme_outlier(spark, rows, outlier):
    separable_rows = [
        {**row, "site_id": 0, "target": [float(row["features"][0] > 0)]} for row in rows
    ]
    examples_df = spark.createDataFrame(
        [
            *separable_rows,
            {**separable_rows[0], "features": [outlier, 0.0], "target": [1.0]},
        ]
    )
    (single_task_model,) = fit_sites(
        examples_df, INITIAL_NETWORK, partial(lbfgs, max_iterations=10)
    ).collect()
    assert single_task_model.final_loss < 0.02
    assert train(examples_df, start=INITIAL_NETWORK, max_iterations=10).loss < 0.02


def test_site_model_is_independent_of_other_sites_in_same_batch(spark, rows):
    small_site_rows = [{**row, "site_id": row["example_id"] // 3} for row in rows]
    models_by_site = {
        model.site_id: model
        for model in fit_sites(
            spark.createDataFrame(small_site_rows), INITIAL_NETWORK, lbfgs
        ).collect()
    }
    for subset_model in fit_sites(
        spark.createDataFrame(small_site_rows[5::-1]), INITIAL_NETWORK, lbfgs
    ).collect():
        assert subset_model == models_by_site[subset_model.site_id]
