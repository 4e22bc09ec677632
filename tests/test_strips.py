import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from layerloom import PIXELS, Network
from layerloom.network import count_parameters
from layerloom.training import dataset
from layerloom.training.dataset import EvaluationRequest, TrainingSet
from layerloom.training.strips import StripAccumulator


def make_noise_images(num_images, num_pixels):
    """Generate synthetic images of random noise."""
    return np.random.default_rng(num_images).integers(
        0, 256, (num_images, num_pixels), dtype=np.uint8
    )


def make_random_network(topology, weight_std=0.2):
    return Network(
        topology,
        np.random.default_rng(1).normal(0, weight_std, count_parameters(topology)),
    )


@pytest.mark.parametrize("spread", [0.2, 400.0])
@pytest.mark.parametrize("topology", [[784, 32, 784], [400, 9, 3, 7, 400], [5, 4, 385]])
def test_strip_accumulator_matches_full_layer_loss_and_gradient(topology, spread):
    network = make_random_network(topology, spread)
    inputs = make_noise_images(60, topology[0])
    targets = (
        None
        if topology[0] == topology[-1]
        else make_noise_images(60, topology[-1]).astype(np.float32) / 128
    )
    accumulator = StripAccumulator(
        network, (255.0, 255.0 if targets is None else 2.0), with_gradient=True
    )
    for row_slice in (slice(0, 10), slice(10, 59), slice(59, 60)):
        accumulator.add(
            inputs[row_slice], None if targets is None else targets[row_slice]
        )

    def compute_reference(dtype):
        scaled_inputs = inputs.astype(dtype) / 255
        return network.total_loss_and_gradient(
            scaled_inputs, scaled_inputs if targets is None else targets / 2
        )

    loss, gradient = compute_reference(np.longdouble)
    rounding_error = np.abs(compute_reference(np.float64)[1] - gradient).max()
    assert accumulator.totals()[0] == pytest.approx(float(loss), rel=1e-12)
    assert (
        np.abs(accumulator.totals()[1] - gradient).max()
        <= 4 * rounding_error + 1e-13 * np.abs(gradient).max()
    )


def test_subsequent_block_does_not_allocate_full_output_width_matrix():
    accumulator = StripAccumulator(
        make_random_network([784, 32, 784]), (255.0, 255.0), with_gradient=True
    )
    block = make_noise_images(168, 784)
    accumulator.add(block, None)
    tracemalloc.start()
    try:
        accumulator.add(block, None)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < block.astype(np.float64).nbytes / 2


def test_wide_target_evaluation_uses_strips_and_respects_group_filter(
    spark, monkeypatch
):
    monkeypatch.delattr(dataset, "_sum_blocks")
    network = make_random_network([784, 4, 784])
    pixels = make_noise_images(400, 784).astype(np.float64)
    df = spark.createDataFrame(
        pa.table({"fold": np.arange(400) % 2, "pixels": list(pixels)})
    )
    requests = [EvaluationRequest(network), EvaluationRequest(network, [1])]
    with TrainingSet(df, PIXELS, PIXELS, group=col("fold")) as training_set:
        results = training_set.evaluate(requests)
        losses = training_set.losses(requests)
    assert losses == [result.loss for result in results]
    for result, inputs in zip(results, [pixels / 255, pixels[1::2] / 255]):
        loss, gradient = network.total_loss_and_gradient(inputs, inputs)
        assert result.loss == pytest.approx(loss / len(inputs), rel=1e-13)
        assert result.gradient == pytest.approx(gradient / len(inputs), abs=1e-14)
        assert result.mean_input == pytest.approx(inputs.mean(axis=0))
