"""Route vectors and queries to posting lists, and scan those lists for nearest neighbours."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from lexitally.llm.tasks.centroids import (
    CentroidGraph,
    iter_batch_slices,
    squared_distances,
)
from lexitally.tasks.matrices import to_matrix
from lexitally.tasks.rows import get_run_offsets

_INDEXING_WIDTH = 16
_CANDIDATE_BATCH_SIZE = 2**18
_RELATIVE_TOLERANCE = 1e-12


def post_vectors(
    graph: CentroidGraph,
    max_replicas: int,
    ratio: float,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Assign each row to its nearest centroid and replicate it to others that are almost as near.

    Adds a ``list`` column with the posting list id and an ``own`` column marking the primary copy.
    """
    for batch in batches:
        beam_width = max(_INDEXING_WIDTH, max_replicas)
        list_ids, distances = graph.search(to_matrix(batch["vector"]), beam_width)
        rows, ranks = np.nonzero(
            distances[:, :max_replicas] <= ratio * distances[:, :1]
        )
        postings = batch.take(rows).append_column(
            "list", pa.array(list_ids[rows, ranks])
        )
        yield postings.append_column("own", pa.array(ranks == 0))


def route_queries(
    graph: CentroidGraph,
    primary_counts: np.ndarray,
    beam_width: int,
    ratio: float,
    k: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit each query once per posting list to probe, with the list id in a ``list`` column.

    Probes the lists whose centroids are within ``ratio`` times the nearest centroid's distance.
    More lists are added until they contain ``k`` vectors besides the query, falling back to all
    lists if necessary.
    """
    for batch in (
        batch[chunk] for batch in batches for chunk in iter_batch_slices(len(batch))
    ):
        list_ids, distances = graph.search(to_matrix(batch["vector"]), beam_width)
        cum_counts = primary_counts[list_ids].cumsum(axis=1)
        should_probe = (distances <= ratio * distances[:, :1]) | (
            cum_counts - primary_counts[list_ids] <= k
        )
        probe_mask = np.zeros((len(batch), len(primary_counts)), bool)
        np.put_along_axis(probe_mask, list_ids, should_probe, axis=1)
        probe_mask[cum_counts[:, -1] <= k] = True
        rows, list_ids = probe_mask.nonzero()
        yield batch.take(rows).append_column("list", pa.array(list_ids))


def scan_lists(k: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield nearest-neighbour candidates from (cell, is_query, id, vector) rows.

    Rows must be sorted by cell, with postings before queries. Only one cell's postings are buffered
    at a time; its queries are streamed.
    """

    def iter_candidates() -> Iterator[pa.RecordBatch]:
        current_cell, postings = None, []
        for batch in batches:
            cells = batch["cell"].to_numpy()
            is_query = batch["is_query"].to_numpy(False)
            for start, end in pairwise(get_run_offsets(2 * cells + is_query)):
                if cells[start] != current_cell:
                    current_cell, postings = cells[start], []
                if not is_query[start]:
                    postings.append(batch[start:end])
                elif postings:
                    yield from _find_nearest(
                        batch[start:end], pa.concat_batches(postings), k
                    )

    return _prune_candidates(iter_candidates(), k)


def scan_all(
    queries: pa.RecordBatch, k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield candidates for a small query set by brute-force scanning every (id, vector) row."""
    return _prune_candidates(
        (result for b in batches for result in _find_nearest(queries, b, k)), k
    )


def _find_nearest(
    queries: pa.RecordBatch, rows: pa.RecordBatch, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield (query_id, vec_id, score) for each query's ``k`` nearest rows, plus possible ties."""
    ids = rows["id"].to_numpy()
    vectors = to_matrix(rows["vector"])
    kth = min(k, len(ids)) - 1
    max_squared_norm = (vectors**2).sum(axis=1).max()
    for chunk in iter_batch_slices(len(queries)):
        query_ids = queries["id"][chunk].to_numpy()
        points = to_matrix(queries["vector"][chunk])
        not_self = query_ids[:, None] != ids
        approx_distances = np.where(
            not_self, squared_distances(points, vectors), np.inf
        )
        tolerance = _RELATIVE_TOLERANCE * (max_squared_norm + (points**2).sum(axis=1))
        threshold = np.partition(approx_distances, kth, axis=1)[:, kth] + tolerance
        query_idx, row_idx = np.nonzero(
            not_self & (approx_distances <= threshold[:, None])
        )
        scores = np.linalg.norm(points[query_idx] - vectors[row_idx], axis=1)
        yield pa.record_batch(
            {"query_id": query_ids[query_idx], "vec_id": ids[row_idx], "score": scores}
        )


def _prune_candidates(
    candidates: Iterable[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Buffer candidates and keep only the top ``k`` per query within each buffer."""
    buffer, n_buffered = [], 0
    for batch in candidates:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= _CANDIDATE_BATCH_SIZE:
            yield _select_top_k(pa.concat_batches(buffer), k)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _select_top_k(pa.concat_batches(buffer), k)


def _select_top_k(candidates: pa.RecordBatch, k: int) -> pa.RecordBatch:
    query_ids, ids, scores = (column.to_numpy() for column in candidates.columns)
    order = np.lexsort((ids, scores, query_ids))
    order = order[
        np.union1d(get_run_offsets(query_ids[order]), get_run_offsets(ids[order]))[:-1]
    ]
    offsets = get_run_offsets(query_ids[order])
    return candidates.take(
        order[np.arange(len(order)) - np.repeat(offsets[:-1], np.diff(offsets)) < k]
    )
