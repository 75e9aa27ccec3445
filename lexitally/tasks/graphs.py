"""Connected components over the edges within a single task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa

# At Spark's default batch size, this buffers one million edges at a time.
_BATCHES_PER_MERGE = 100


def local_roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield (id, root, n_links) for each node of the (a, b, a_priority, b_priority) edges.

    A node's root is the lowest-priority node reachable through the currently buffered edges.
    """
    batches = iter(batches)
    while chunk := list(islice(batches, _BATCHES_PER_MERGE)):
        a, b, a_priority, b_priority = (
            c.to_numpy() for c in pa.Table.from_batches(chunk).columns
        )
        _, first_idx, endpoints, degrees = np.unique(
            np.r_[a_priority, b_priority], True, True, True
        )
        ids = np.r_[a, b][first_idx]
        roots = union_components(np.arange(len(ids)), endpoints.reshape(2, -1))
        yield pa.record_batch({"id": ids, "root": ids[roots], "n_links": degrees})


def union_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Union the 2 x N array of ``edges`` and return the lowest node in each node's component."""
    while not np.array_equal(*roots[edges]):
        np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots
