import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import array, col, lit

from layerloom import Network, session
from layerloom.operators import inspection, scoring
from layerloom.operators import weights as W
from layerloom.operators.comparison import compute_model_errors
from layerloom.sources.models import FLAT_MODEL_SCHEMA, model_table
from tests import brute_force
from tests.brute_force import TINY_INPUTS, TINY_TARGETS, TINY_TOPOLOGY, TINY_WEIGHTS

TINY_NETWORK = Network(TINY_TOPOLOGY, TINY_WEIGHTS)
ROWS = [
    {"features": features, "target": target}
    for features, target in zip(TINY_INPUTS, TINY_TARGETS)
]


@pytest.fixture
def examples(spark):
    return spark.createDataFrame(ROWS)


def test_weight_layout_matches_spark_multilayer_perceptron(spark):
    vectors = [
        Vectors.dense(0.5, -2),
        Vectors.sparse(2, {1: 3.0}),
        Vectors.sparse(2, {}),
    ]
    df = spark.createDataFrame(
        [(vector, 0.0) for vector in vectors], ["features", "label"]
    )
    perceptron = MultilayerPerceptronClassifier(
        layers=TINY_TOPOLOGY, initialWeights=TINY_WEIGHTS, maxIter=0
    ).fit(df)
    for row in scoring.predict(
        perceptron.transform(df), TINY_NETWORK, into="ours"
    ).collect():
        assert row.ours == pytest.approx(1 / (1 + np.exp(-row.rawPrediction.toArray())))


def test_layer_zero_is_input_and_last_layer_is_prediction(examples):
    rows = scoring.layer_output(
        scoring.layer_output(examples, TINY_NETWORK, 0, into="first"),
        TINY_NETWORK,
        2,
        into="last",
    ).collect()
    assert [row.first for row in rows] == TINY_INPUTS
    assert [row.last for row in rows] == pytest.approx(
        brute_force.outputs(TINY_TOPOLOGY, TINY_WEIGHTS, TINY_INPUTS)
    )


@pytest.mark.parametrize("layer", [-1, 3])
def test_layer_output_rejects_out_of_range_index(examples, layer):
    with pytest.raises(ValueError, match="out of range"):
        scoring.layer_output(examples, TINY_NETWORK, layer)


def test_null_input_returns_null_and_wrong_vector_size_raises(spark):
    df = spark.createDataFrame(
        [(None,), ([1.0, 1.0],), (None,), ([1.0],)], "features array<double>"
    ).coalesce(1)
    assert [
        row.predicted_class
        for row in scoring.classify(df.limit(3), TINY_NETWORK).collect()
    ] == [None, 1, None]
    with pytest.raises(
        PySparkException, match="expected vectors of 2 values, found one of 1"
    ):
        scoring.predict(df, TINY_NETWORK).collect()


def test_predictions_are_bitwise_identical_across_batch_sizes(spark):
    network = Network.random([784, 16, 10], 1)
    image = np.random.default_rng(0).random(784)
    df = (
        spark.range(1, numPartitions=1)
        .union(spark.range(7, numPartitions=1))
        .union(spark.range(0, 1001, 1, 1))
    )
    scored_df = scoring.predict(df.withColumn("features", lit(image)), network)
    assert scored_df.select("prediction").distinct().count() == 1


def test_rejects_network_exceeding_broadcast_limit(examples, monkeypatch):
    monkeypatch.setattr(session, "MAX_SHARED_PARAMETERS", 16)
    with pytest.raises(ValueError, match="too many to broadcast"):
        scoring.predict(examples, TINY_NETWORK)


def test_model_table_exceeding_broadcast_limit_is_scored_in_multiple_passes(
    spark, examples, monkeypatch
):
    monkeypatch.setattr(session, "MAX_SHARED_PARAMETERS", 40)
    weights = {
        f"m{seed}": Network.random(TINY_TOPOLOGY, seed).weights.tolist()
        for seed in range(5)
    }
    models_df = spark.createDataFrame(
        [(name, TINY_TOPOLOGY, w) for name, w in weights.items()], FLAT_MODEL_SCHEMA
    )
    actual = {
        name: total / n
        for name, n, total, _ in compute_model_errors(
            examples, models_df, ["model_name"]
        ).collect()
    }
    assert actual == pytest.approx(
        {
            name: brute_force.mean_error(TINY_TOPOLOGY, w, ROWS)
            for name, w in weights.items()
        }
    )


def test_early_layer_ablation_matches_zeroing_outgoing_weights(examples):
    network = Network.random([2, 3, 4, 2], 5)
    for row in inspection.node_ablation(examples, network).collect():
        ablated = network.weights.copy()
        ablated[9 + 4 * row.node :][:4] = 0
        assert row.error_rate == pytest.approx(
            brute_force.mean_error(network.topology, ablated, ROWS), abs=1e-14
        )


def test_correlation_is_null_for_constant_node_and_accurate_for_low_variance_node(
    spark,
):
    network = Network([1, 3], [0.0, 1e-7, -1e-7, 0.3, 2.0, -300.0])
    df = spark.range(1000).select(array("id").alias("features"))
    actual = {
        (a, b): correlation
        for a, b, correlation in inspection.node_correlations(df, network).collect()
    }
    assert actual == {(0, 1): None, (0, 2): None, (1, 2): pytest.approx(-1, abs=1e-8)}


def test_layer_weights_returns_requested_layer(spark):
    (row,) = W.layer_weights(model_table(spark, TINY_NETWORK), [], layer=2).collect()
    assert (row.layer_weights, row.biases) == (TINY_WEIGHTS[9:], TINY_WEIGHTS[15:])


@pytest.mark.parametrize("layer", [0, 3])
def test_layer_weights_rejects_out_of_range_index(spark, layer):
    with pytest.raises((ValueError, PySparkException), match="out of range"):
        W.layer_weights(model_table(spark, TINY_NETWORK), [], layer).collect()


def test_random_weight_table_matches_network_initialization(spark):
    seeds_df = spark.createDataFrame(
        [([5, 3, 2], 42), ([5, 3, 2], -(2**40))], "topology array<int>, seed bigint"
    )
    rows = W.collect_weights(
        seeds_df,
        W.random_weights(seeds_df.repartition(3), ["seed"], col("seed")),
        ["seed"],
    ).collect()
    assert len(rows) == 2
    for topology, seed, weights in rows:
        assert weights == Network.random(topology, seed).weights.tolist()
