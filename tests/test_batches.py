from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from layerloom import batches
from layerloom.training import blocks
from tests.awkward_tables import VEC

MATRIX = [[0.0, 0.5, 0.0], [120.0, 0.0, -3.0], [0.0, 0.0, 0.0]]


@pytest.mark.parametrize(
    "vectors",
    [
        pa.array([None, *MATRIX]),
        pa.array([None, "0\t.5\t-0", "1.2e2\t+0.\t -3 ", "0\t00\t1e-999"]),
        pa.array([None, (3, [1], [0.5]), (3, None, MATRIX[1]), (3, [], [])], VEC),
    ],
)
def test_array_text_and_struct_vectors_convert_to_same_matrix(vectors):
    assert batches.lengths(vectors).tolist() == [0, 3, 3, 3]
    assert batches.to_matrix(vectors[1:], 3).tolist() == MATRIX
    with pytest.raises(ValueError, match="expected vectors of 4 values"):
        batches.to_matrix(vectors[1:], 4)


def test_layers_are_regrouped_by_row():
    layers = [np.array([[1.0, 2.0], [3.0, 4.0]]), np.array([[5.0], [6.0]])]
    assert batches.to_vector_lists(layers).to_pylist() == [[[1, 2], [5]], [[3, 4], [6]]]


def test_coalesce_batches_limits_size_and_preserves_rows(monkeypatch):
    monkeypatch.setattr(batches, "_LOT_BYTES", 16)
    coalesced = batches.coalesce_batches(pa.record_batch({"id": [i]}) for i in range(5))
    assert [batch["id"].to_pylist() for batch in coalesced] == [[0, 1], [2, 3], [4]]


@pytest.mark.parametrize("count", [0, 1, 64])
def test_pack_blocks_consumes_all_input_before_yielding_with_bounded_memory(
    monkeypatch, count
):
    monkeypatch.setattr(
        blocks.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0)
    )
    features = np.random.default_rng(0).random((640, 100))
    baseline_bytes = pa.total_allocated_bytes()
    allocated_bytes = []
    vectors = {
        "features": batches.to_vectors(features),
        "target": batches.to_vectors(features[:, :1]),
    }

    def generate_batches():
        for _ in range(count):
            allocated_bytes.append(pa.total_allocated_bytes() - baseline_bytes)
            yield pa.record_batch({"group": [0] * 640, **vectors})

    cumulative_row_counts = []
    for packed in blocks.pack_blocks(
        batches.FEATURES, batches.TARGET, generate_batches()
    ):
        assert len(allocated_bytes) == count and max(allocated_bytes) < 4 * 2**20
        assert np.array_equal(
            blocks.decode_matrix(packed["inputs"][0], 640, 100, 1.0), features
        )
        cumulative_row_counts += packed["part_rows"].to_pylist()
    assert cumulative_row_counts == [640 * (i + 1) for i in range(count)]
