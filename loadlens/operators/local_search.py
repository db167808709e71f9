"""Distance searches over the bounded set of points held in memory by a single task."""

import math
from collections.abc import Iterator

import numpy as np

from loadlens.operators.batches import distance_slack, row_slices, squared_distances

_QUERY_CHUNK_ROWS = 128
_POINT_CHUNK_ROWS = 64


def min_box_distances(
    low: np.ndarray, high: np.ndarray, other_low: np.ndarray, other_high: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the distance between points in two bounding boxes."""
    gaps = np.maximum(np.maximum(low - other_high, other_low - high), 0)
    return np.sqrt(np.einsum("...i,...i", gaps, gaps)) * (1 - 1e-12)


def _spatial_chunks(x: np.ndarray, max_size: int) -> list[np.ndarray]:
    """Split row indices into spatially compact chunks of at most ``max_size`` rows."""
    pending, chunks = [np.arange(len(x))], []
    while pending:
        rows = pending.pop()
        if len(rows) <= max_size:
            chunks.append(rows)
        else:
            axis = x[rows[:: len(rows) // 32 + 1]].var(axis=0).argmax()
            rows = rows[x[rows, axis].argpartition(len(rows) // 2)]
            pending += [rows[: len(rows) // 2], rows[len(rows) // 2 :]]
    return chunks


class NeighbourIndex:
    """Task-local spatial index that finds candidate neighbours for a compact chunk of queries."""

    def __init__(self, points: np.ndarray):
        self._chunks = _spatial_chunks(points, _POINT_CHUNK_ROWS)
        self._low = np.array([points[rows].min(axis=0) for rows in self._chunks])
        self._high = np.array([points[rows].max(axis=0) for rows in self._chunks])

    @staticmethod
    def query_chunks(queries: np.ndarray) -> list[np.ndarray]:
        """Split query indices into spatially compact chunks."""
        return _spatial_chunks(queries, _QUERY_CHUNK_ROWS)

    def _rows(self, chunk_indices: np.ndarray) -> np.ndarray:
        return np.sort(
            np.concatenate(
                [np.zeros(0, int), *(self._chunks[i] for i in chunk_indices)]
            )
        )

    def around(self, x: np.ndarray, min_points: int) -> np.ndarray:
        """Return indices of at least ``min_points`` points near the query centroid, or all if there are fewer."""
        squared_dists = np.square((self._low + self._high) / 2 - x.mean(axis=0)).sum(
            axis=1
        )
        return self._rows(
            squared_dists.argsort()[: math.ceil(2 * min_points / _POINT_CHUNK_ROWS)]
        )

    def labels_by_chunk(self, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each chunk's minimum label and whether all of its points share that label."""
        min_labels, max_labels = np.transpose(
            [(labels[rows].min(), labels[rows].max()) for rows in self._chunks]
        )
        return min_labels, min_labels == max_labels

    def candidates(
        self, x: np.ndarray, radii: np.ndarray, chunk_mask: np.ndarray | bool = True
    ) -> np.ndarray:
        """Return sorted indices of a superset of the points within any query's radius, limited to ``chunk_mask``."""
        nearby = np.flatnonzero(
            chunk_mask
            & (
                min_box_distances(x.min(axis=0), x.max(axis=0), self._low, self._high)
                <= radii.max()
            )
        )
        squared_gaps = np.zeros((len(nearby), len(x)))
        for coords, low, high in zip(
            np.ascontiguousarray(x.T), self._low[nearby].T, self._high[nearby].T
        ):
            squared_gaps += np.square(
                np.minimum(np.maximum(coords, low[:, None]), high[:, None]) - coords
            )
        return self._rows(nearby[(squared_gaps <= radii**2 * (1 + 1e-12)).any(axis=1)])


def kth_smallest_upper_bound(squared_dists: np.ndarray, k: int) -> np.ndarray:
    """Return a close upper bound on each column's k-th smallest entry, more cheaply than exact selection."""
    if len(squared_dists) < k:
        return np.full(squared_dists.shape[1], np.inf)
    if num_blocks := len(squared_dists) // (8 * k):
        squared_dists = (
            squared_dists[: num_blocks * 8 * k]
            .reshape(num_blocks, 8 * k, -1)
            .min(axis=0)
        )
    return np.partition(np.ascontiguousarray(squared_dists.T), k - 1, axis=1)[:, k - 1]


def find_pairs_within_radius(
    queries: np.ndarray, points: np.ndarray, radii: np.ndarray, k: int | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield query indices, point indices and exact distances of pairs within each query's radius, in point order.

    Approximate distances from a matrix product are used only as a prefilter. If ``k`` is given, pairs that
    cannot be among a query's ``k`` nearest may be pruned.
    """
    threshold = radii**2
    for rows in row_slices(len(points), len(queries), cells=1 << 20):
        approx_squared_dists = squared_distances(points[rows], queries)
        tolerance = distance_slack(points[rows], queries)
        if k:
            threshold = np.minimum(
                threshold, kth_smallest_upper_bound(approx_squared_dists, k) + tolerance
            )
        point_idx, query_idx = np.divmod(
            np.flatnonzero(approx_squared_dists <= threshold + tolerance), len(queries)
        )
        point_idx += rows.start
        distances = np.sqrt(
            np.square(
                queries.take(query_idx, axis=0) - points.take(point_idx, axis=0)
            ).sum(axis=1)
        )
        in_radius = distances <= radii[query_idx]
        yield query_idx[in_radius], point_idx[in_radius], distances[in_radius]
