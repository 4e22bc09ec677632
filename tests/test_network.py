import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from layerloom import Network
from tests import brute_force
from tests.brute_force import TINY_INPUTS, TINY_TARGETS, TINY_TOPOLOGY, TINY_WEIGHTS

TINY_NETWORK = Network(TINY_TOPOLOGY, TINY_WEIGHTS)
topologies = st.lists(st.integers(1, 5), min_size=2, max_size=5)


def test_forward_pass_matches_hand_computed_values():
    _, hidden, outputs = TINY_NETWORK.activations(np.array(TINY_INPUTS))
    assert hidden[1] == pytest.approx([0.331812228, 0.377540669, 0.425557483], abs=1e-8)
    assert outputs[0] == pytest.approx([0.757224540, 0.798997669], abs=1e-8)
    assert outputs[3] == pytest.approx([0.717523506, 0.750729264], abs=1e-8)


def test_loss_gradient_and_step_match_hand_computed_values():
    inputs = np.array(TINY_INPUTS)
    targets = np.array(TINY_TARGETS)
    loss, gradient = (
        total / 4 for total in TINY_NETWORK.total_loss_and_gradient(inputs, targets)
    )
    assert loss == pytest.approx(0.315993077, abs=1e-8)
    assert gradient[[0, 5, 6, 9, 16]] == pytest.approx(
        [0.001131182, 0.005826287, 0.002815329, 0.013811116, 0.047428498], abs=1e-8
    )
    updated_network = TINY_NETWORK.with_weights(TINY_NETWORK.weights - 0.5 * gradient)
    assert updated_network.total_loss(inputs, targets) / 4 == pytest.approx(
        0.312873449, abs=1e-8
    )


@settings(deadline=None, database=None)
@given(topologies, st.integers(0, 1000))
def test_backpropagation_matches_numerical_gradient(topology, seed):
    rng = np.random.default_rng(seed)
    network = Network.random(topology, seed)
    inputs = rng.normal(size=(3, topology[0]))
    targets = rng.random((3, topology[-1]))
    rows = [
        {"features": features, "target": target}
        for features, target in zip(inputs, targets)
    ]
    expected = brute_force.gradient(topology, network.weights, rows)
    assert network.total_loss_and_gradient(inputs, targets)[1] / 3 == pytest.approx(
        expected, abs=1e-13
    )


@settings(deadline=None, database=None)
@given(topologies)
def test_stacking_layers_reconstructs_network(topology):
    network = Network.random(topology, 1)
    rebuilt = network.up_to(1)
    for layer in range(2, len(topology)):
        rebuilt = rebuilt.followed_by(network.layer(layer))
    assert (rebuilt.topology, list(rebuilt.weights)) == (
        network.topology,
        list(network.weights),
    )


def test_initial_weights_span_expected_range_and_depend_on_seed():
    network = Network.random([64, 30, 10], 42)
    assert network.weights[:3] == pytest.approx(
        [0.011854423, -0.011234429, -0.002355512], abs=1e-9
    )
    for block, bound in zip(network.blocks(), [2.4 / 65, 2.4 / 31]):
        assert (
            -bound <= block.min() < -0.95 * bound and 0.95 * bound < block.max() < bound
        )
    assert not np.isin(network.weights, Network.random([64, 30, 10], 43).weights).any()


@pytest.mark.filterwarnings("error")
def test_sigmoid_saturates_on_extreme_inputs_without_warning():
    assert Network([1, 2], [1, -1, 0, 0]).outputs(np.array([[1e300]])).tolist() == [
        [1.0, 0.0]
    ]


@pytest.mark.parametrize(
    "topology, count",
    [([2, 3, 2], 16), ([2, 3, 2], 18), ([2], 0), ([2, 0, 1], 1), ([2, None], 3)],
)
def test_rejects_invalid_topology_or_weight_count(topology, count):
    with pytest.raises(ValueError, match="topology"):
        Network(topology, [0.0] * count)


@pytest.mark.parametrize("layer", [-1, 0, 3])
def test_layer_rejects_out_of_range_index(layer):
    with pytest.raises(ValueError, match="out of range"):
        TINY_NETWORK.layer(layer)
