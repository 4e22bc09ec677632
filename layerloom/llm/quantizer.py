"""IVF-PQ: coarse inverted lists with product-quantised residuals (Jegou, Douze and Schmid, 2011)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# These limits cap a quantiser at (4096 + 256) * 2048 floats, or 34 MiB.
MAX_LISTS = 4096
MAX_WIDTH = 2048

_CODEBOOK_SIZE = 256
_SUBSPACE_WIDTH = 8
_POINTS_PER_CENTROID = 16
_KMEANS_ITERATIONS = 8
_CALIBRATION_PAIRS = 4096
_CHUNK_ROWS = 1024


class Quantizer(NamedTuple):
    """An IVF-PQ model: a centroid per inverted list, a residual codebook per subspace and the number of lists to probe."""

    centroids: np.ndarray
    codebooks: np.ndarray
    probes: int

    @classmethod
    def fit(
        cls, unit_vectors: np.ndarray, n_lists: int, cosine: float, recall: float
    ) -> Quantizer:
        """Train on shuffled unit vectors and calibrate the probe count to reach ``recall`` at similarity ``cosine``."""
        dim = min(
            unit_vectors.shape[1] + -unit_vectors.shape[1] % _SUBSPACE_WIDTH, MAX_WIDTH
        )
        held_out, training = np.split(
            _pad_or_truncate(unit_vectors, dim), [len(unit_vectors) // 5]
        )
        centroids = _k_means(
            training,
            max(1, min(n_lists, MAX_LISTS, len(training) // _POINTS_PER_CENTROID)),
        )
        residuals = _split_subspaces(
            training - centroids[_nearest_centroids(training, centroids)]
        )
        codebooks = np.stack(
            [
                _k_means(subvectors, min(_CODEBOOK_SIZE, len(subvectors)))
                for subvectors in residuals
            ]
        )
        return cls(
            centroids,
            codebooks,
            _calibrate_probe_count(held_out, centroids, cosine, recall),
        )

    def points(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Pad or truncate vectors to the quantiser's dimension. Neither operation increases pairwise distances."""
        return _pad_or_truncate(unit_vectors, self.centroids.shape[1])

    def nearest_lists(self, points: np.ndarray) -> np.ndarray:
        """Return the inverted lists to probe for each point, starting with its assigned list."""
        nearest = [
            np.argsort(_squared_distances(chunk, self.centroids))[
                :, : self.probes
            ].copy()
            for chunk in _split_chunks(points)
        ]
        return np.concatenate(nearest)

    def encode(
        self, points: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's PQ code (one byte per residual subspace) and its reconstruction error."""
        residuals = _split_subspaces(points - self.centroids[list_ids])
        codes = np.stack(
            [
                _nearest_centroids(subvectors, codebook)
                for subvectors, codebook in zip(residuals, self.codebooks)
            ]
        )
        errors = residuals - np.take_along_axis(
            self.codebooks, codes[:, :, None], axis=1
        )
        return np.ascontiguousarray(codes.T, np.uint8), np.sqrt(
            np.square(errors).sum(axis=(0, 2))
        )

    def distances(
        self, points: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric distances from exact points (columns) to a list's encoded vectors (rows) by table lookup."""
        sq_distances = np.zeros((len(codes), len(points)), np.float32)
        for subvectors, codebook, code in zip(
            _split_subspaces(points - self.centroids[list_id]), self.codebooks, codes.T
        ):
            sq_distances += _squared_distances(codebook, subvectors)[code]
        return np.sqrt(sq_distances.clip(0))


def _calibrate_probe_count(
    points: np.ndarray, centroids: np.ndarray, cosine: float, recall: float
) -> int:
    """Estimate the probe count needed for ``recall``, using synthetic neighbours rotated to similarity ``cosine``."""
    if len(centroids) == 1:
        return 1
    queries, targets = np.random.default_rng(0).choice(points, (2, _CALIBRATION_PAIRS))
    orthogonal = targets - queries * (queries * targets).sum(axis=1, keepdims=True)
    norms = np.linalg.norm(orthogonal, axis=1, keepdims=True)
    valid = norms[:, 0] > 1e-3
    if not valid.any():
        return len(centroids)
    queries, targets = (
        queries[valid],
        cosine * queries[valid]
        + np.sqrt(1 - cosine**2) * orthogonal[valid] / norms[valid],
    )
    required_probes = np.minimum(
        _target_list_rank(queries, targets, centroids),
        _target_list_rank(targets, queries, centroids),
    )
    return int(np.quantile(required_probes, recall, method="higher"))


def _target_list_rank(
    queries: np.ndarray, targets: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    ranks = []
    for chunk, target_list_ids in zip(
        _split_chunks(queries), _split_chunks(_nearest_centroids(targets, centroids))
    ):
        sq_distances = _squared_distances(chunk, centroids)
        ranks.append(
            (
                sq_distances
                <= np.take_along_axis(sq_distances, target_list_ids[:, None], axis=1)
            ).sum(axis=1)
        )
    return np.concatenate(ranks)


def _k_means(points: np.ndarray, n_clusters: int) -> np.ndarray:
    points = points[: n_clusters * 4 * _POINTS_PER_CENTROID]
    centroids = points[:n_clusters].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        cluster_sizes = np.bincount(assignments, minlength=n_clusters)[:, None]
        np.divide(sums, cluster_sizes, out=centroids, where=cluster_sizes > 0)
    return centroids


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = np.square(centroids).sum(axis=1) / 2
    return np.concatenate(
        [
            (chunk @ centroids.T - half_sq_norms).argmax(axis=1)
            for chunk in _split_chunks(points)
        ]
    )


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        np.square(left).sum(axis=1)[:, None]
        + (-2 * left) @ right.T
        + np.square(right).sum(axis=1)
    )


def _split_subspaces(residuals: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(
        residuals.reshape(len(residuals), -1, _SUBSPACE_WIDTH).swapaxes(0, 1)
    )


def _pad_or_truncate(vectors: np.ndarray, dim: int) -> np.ndarray:
    return np.pad(
        vectors[:, :dim].astype(np.float32),
        [(0, 0), (0, max(dim - vectors.shape[1], 0))],
    )


def _split_chunks(rows: np.ndarray) -> list[np.ndarray]:
    return [
        rows[start : start + _CHUNK_ROWS] for start in range(0, len(rows), _CHUNK_ROWS)
    ]
