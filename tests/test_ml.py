"""Tests for the Spark ML pipeline stages. The digit lines are synthetic test data."""

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors

from layerloom import Network
from layerloom.ml import (
    DigitLineParser,
    NetworkEstimator,
    NetworkModel,
    RowErrorEvaluator,
)
from tests.brute_force import TINY_INPUTS, TINY_TARGETS, TINY_TOPOLOGY, TINY_WEIGHTS


@pytest.fixture
def lines(spark):
    return spark.createDataFrame(
        [("255\t0\t0",), ("0\t255\t1",), ("x\ty\tlabel",)], ["line"]
    )


@pytest.fixture
def examples(spark):
    return spark.createDataFrame(zip(TINY_INPUTS, TINY_TARGETS), ["features", "target"])


@pytest.fixture
def tiny():
    return NetworkModel(Network(TINY_TOPOLOGY, TINY_WEIGHTS))


def test_stages_fit_save_load_and_evaluate(lines, tmp_path):
    parser = DigitLineParser(pixels=2, classes=2, handleInvalid="skip")
    estimator = NetworkEstimator(
        hiddenLayers=[3], maxIter=8, seed=1, predictionCol="scores"
    )
    Pipeline(stages=[parser, estimator]).save(str(tmp_path / "stages"))
    model = Pipeline.load(str(tmp_path / "stages")).fit(lines)
    model.save(str(tmp_path / "fitted"))

    scored_df = PipelineModel.load(str(tmp_path / "fitted")).transform(lines)
    summary = model.stages[-1].summary
    assert summary.rows == 2 and summary.loss < 0.01
    assert RowErrorEvaluator(predictionCol="scores").evaluate(
        scored_df
    ) == pytest.approx(2 * summary.loss)


def test_parser_raises_on_invalid_line_by_default(lines):
    with pytest.raises(PySparkException, match="bad line: pixel"):
        DigitLineParser(pixels=2, classes=2).transform(lines).collect()


def test_sparse_and_dense_vectors_train_like_arrays(spark, examples):
    sparse = [
        Vectors.sparse(2, {i: value for i, value in enumerate(features) if value})
        for features in TINY_INPUTS
    ]
    vectors_df = spark.createDataFrame(
        zip(sparse, map(Vectors.dense, TINY_TARGETS)), ["features", "target"]
    )
    estimator = NetworkEstimator(hiddenLayers=[2], maxIter=2, seed=3)
    model = estimator.fit(vectors_df)
    assert model.summary.losses == estimator.fit(examples).summary.losses
    assert RowErrorEvaluator().evaluate(model.transform(vectors_df)) == pytest.approx(
        2 * model.summary.loss
    )


def test_warm_starts_from_initial_model_or_weights(examples, tiny):
    from_model = NetworkEstimator(initialModel=tiny, maxIter=1).fit(examples).summary
    from_weights = (
        NetworkEstimator(hiddenLayers=[3], initialWeights=TINY_WEIGHTS, maxIter=1)
        .fit(examples)
        .summary
    )
    assert (
        from_model.losses == from_weights.losses
        and from_model.start_loss == pytest.approx(0.315993077)
    )
    assert list(tiny.network.weights) == TINY_WEIGHTS


def test_model_records_generated_seed(examples):
    model = NetworkEstimator(maxIter=0).fit(examples)
    assert list(model.network.weights) == list(
        Network.random([2, 2], model.getSeed()).weights
    )


def test_model_exposes_hidden_activations_and_weight_table(examples, tiny):
    hidden = tiny.transform(examples, {tiny.outputLayer: 1}).first().prediction
    assert hidden == pytest.approx([0.450166003, 0.475020813, 0.5])
    assert [row.pos for row in tiny.weightTable().filter("is_bias").collect()] == [
        6,
        7,
        8,
        15,
        16,
    ]


def test_hidden_layer_feeds_builtin_estimator_after_save_and_load(
    examples, tiny, tmp_path
):
    tiny.setParams(outputLayer=1, outputVectors=True, predictionCol="hidden")
    labelled_df = examples.withColumn("label", examples.features[0])
    model = Pipeline(
        stages=[tiny, LogisticRegression(featuresCol="hidden", maxIter=10)]
    ).fit(labelled_df.coalesce(1))
    model.save(str(tmp_path / "fitted"))
    rows = PipelineModel.load(str(tmp_path / "fitted")).transform(labelled_df).collect()
    assert [row.prediction for row in rows] == [0, 0, 1, 1]
    assert rows[0].hidden.toArray() == pytest.approx([0.450166003, 0.475020813, 0.5])


def test_evaluator_returns_nan_for_empty_input(examples, tiny):
    assert math.isnan(RowErrorEvaluator().evaluate(tiny.transform(examples.limit(0))))
