"""Centroid training and graph-based nearest-centroid search for a vector index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_POINT_BATCH_SIZE = 512
_GRAPH_DEGREE = 24
_SPLIT_PASSES = 4
_REFINE_PASSES = 4


def iter_batch_slices(n_points: int) -> Iterator[slice]:
    return (
        slice(start, start + _POINT_BATCH_SIZE)
        for start in range(0, n_points, _POINT_BATCH_SIZE)
    )


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances with a single matrix product.

    Precision is limited by the rounding error of the squared norms.
    """
    return (
        (points**2).sum(axis=1)[:, None]
        + (others**2).sum(axis=1)
        - 2 * points @ others.T
    )


def fit_balanced_centroids(
    sample: np.ndarray, n_centroids: int, seed: int
) -> np.ndarray:
    """Initialize centroids from equal-sized clusters of ``sample`` and refine them with k-means."""
    centroids = np.array(
        list(_bisect_balanced(sample, n_centroids, np.random.default_rng(seed)))
    )
    for _ in range(_REFINE_PASSES):
        # Count each centroid as a member of its own cluster, so an empty cluster keeps its centroid.
        sums = centroids.copy()
        counts = np.ones(n_centroids)
        for batch_slice in iter_batch_slices(len(sample)):
            nearest = squared_distances(sample[batch_slice], centroids).argmin(axis=1)
            np.add.at(sums, nearest, sample[batch_slice])
            np.add.at(counts, nearest, 1)
        centroids = sums / counts[:, None]
    return centroids


def _bisect_balanced(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield the means of equal-sized clusters found by recursive, size-constrained 2-means."""
    if n_clusters == 1:
        yield points.mean(axis=0)
        return
    n_left = len(points) * (n_clusters // 2) // n_clusters
    direction = rng.normal(size=points.shape[1])
    for _ in range(_SPLIT_PASSES):
        left, right = np.split(
            points[np.argsort(points @ direction, kind="stable")], [n_left]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    yield from _bisect_balanced(left, n_clusters // 2, rng)
    yield from _bisect_balanced(right, n_clusters - n_clusters // 2, rng)


class CentroidGraph:
    """A relative neighbourhood graph over the centroids, with a ring to guarantee connectivity."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        nodes = np.arange(len(centroids))
        self._links = np.concatenate(
            [self._link(nodes[chunk]) for chunk in iter_batch_slices(len(nodes))]
        )
        self._entries = nodes[:: int(len(nodes) ** 0.5)]

    def _link(self, nodes: np.ndarray) -> np.ndarray:
        """Select each node's nearest neighbours, pruning any closer to an already selected one.

        Pruning spreads the edges across different directions. Unused edge slots become self-loops.
        """
        rows = np.arange(len(nodes))
        neighbours = [(nodes + 1) % len(self.centroids)]
        distances = squared_distances(self.centroids[nodes], self.centroids)
        distances[rows, nodes] = distances[rows, neighbours[0]] = np.inf
        for _ in range(_GRAPH_DEGREE):
            nearest = np.where(
                np.isinf(distances).all(axis=1), nodes, distances.argmin(axis=1)
            )
            is_pruned = (
                squared_distances(self.centroids[nearest], self.centroids) < distances
            )
            distances[is_pruned] = distances[rows, nearest] = np.inf
            neighbours.append(nearest)
        return np.stack(neighbours, axis=1)

    def search(
        self, points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's approximate ``beam_width`` nearest centroids and their distances.

        Results are sorted by ascending distance.
        """
        beam_width = min(beam_width, len(self.centroids))
        results = [
            self._beam_search(points[chunk], beam_width)
            for chunk in iter_batch_slices(len(points))
        ]
        return tuple(map(np.concatenate, zip(*results, strict=True)))

    def _beam_search(
        self, points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorized beam search, expanding each point's nearest unexpanded centroid per step."""
        beam = np.zeros((len(points), beam_width), np.int64)
        distances = np.full(beam.shape, np.inf)
        unexpanded = np.zeros(beam.shape, bool)
        visited = np.zeros((len(points), len(self.centroids)), bool)
        active = np.arange(len(points))
        candidates = np.tile(self._entries, (len(points), 1))
        while len(active):
            is_new = ~visited[active[:, None], candidates]
            visited[active[:, None], candidates] = True
            new_distances = np.full(candidates.shape, np.inf)
            deltas = (
                self.centroids[candidates[is_new]] - points[active[is_new.nonzero()[0]]]
            )
            new_distances[is_new] = np.linalg.norm(deltas, axis=1)
            best = np.argsort(
                np.c_[distances[active], new_distances], axis=1, kind="stable"
            )[:, :beam_width]
            for state, update in (
                (beam, candidates),
                (distances, new_distances),
                (unexpanded, is_new),
            ):
                state[active] = np.take_along_axis(
                    np.c_[state[active], update], best, axis=1
                )

            active = active[unexpanded[active].any(axis=1)]
            to_expand = unexpanded[active].argmax(axis=1)
            unexpanded[active, to_expand] = False
            candidates = self._links[beam[active, to_expand]]
        return beam, distances
