"""Matrix operations on the rows within a single task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lexitally.tasks.rows import get_run_offsets, rebatch_by_key

_ROWS_PER_BLOCK = 512


def to_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a float64 matrix, one row per list."""
    return lists.flatten().to_numpy().astype(np.float64).reshape(len(lists), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array, one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def column_products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute column dot products of a sparse matrix whose rows are lists of (column name, value).

    For each column pair ``a`` < ``b`` that co-occurs in a batch, yields the number of rows
    containing both columns and their dot product.
    """
    for batch in batches:
        rows = batch.column(0)
        labels, values = rows.flatten().flatten()
        names = labels.unique().sort()
        coords = (
            np.repeat(np.arange(len(rows)), rows.value_lengths()),
            pc.index_in(labels, names).to_numpy(),
        )
        matrix, indicator = np.zeros((2, len(rows), len(names)))
        matrix[coords], indicator[coords] = values.to_numpy(), 1
        cooccurrences = indicator.T @ indicator
        a, b = np.nonzero(np.triu(cooccurrences, 1))
        yield pa.record_batch(
            {
                "a": names.take(a),
                "b": names.take(b),
                "n_rows": cooccurrences[a, b].astype(np.int64),
                "product": (matrix.T @ matrix)[a, b],
            }
        )


def multiply_rows(
    matrix: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Right-multiply each (id, row) record by a small matrix."""
    for batch in batches:
        product = to_matrix(batch["row"]) @ matrix
        yield pa.record_batch({"id": batch["id"], "row": to_list_array(product)})


def compute_gram_rows(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the Gram matrix (X^T X) of the task's ``row`` vectors as (id, row) records."""
    gram = np.zeros((width, width))
    for matrix in (to_matrix(batch["row"]) for batch in batches):
        gram += matrix.T @ matrix
    yield pa.record_batch({"id": np.arange(width), "row": to_list_array(gram)})


def bucket_by_pivots(
    pivots: np.ndarray, n_buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replicate each row for the pivots nearest its ``vector``; ``bucket`` is the pivot index."""
    n_buckets = min(n_buckets, len(pivots))
    for batch in _slice_batches(batches):
        cosines = to_matrix(batch["vector"]).astype(pivots.dtype) @ pivots.T
        buckets = np.argpartition(cosines, -n_buckets, axis=1)[:, -n_buckets:]
        replicated = batch.take(np.repeat(np.arange(len(batch)), n_buckets))
        yield replicated.append_column("bucket", pa.array(buckets.ravel()))


def find_nearest_to_probes(
    names: list[str], probes: np.ndarray, k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield (probe, cosine, vector) for the task's top ``k`` (name, vector) rows per probe."""
    probe_idx = np.arange(len(probes))[:, None]
    top_cosines = np.full((len(probes), k), -np.inf)
    nearest = np.zeros((len(probes), k, probes.shape[1]))
    for batch in _slice_batches(batches):
        vectors = to_matrix(batch["vector"])
        is_self = (
            pc.index_in(batch["name"], pa.array(names)).fill_null(-1).to_numpy()
            == probe_idx
        )
        cosines = np.hstack(
            [top_cosines, np.where(is_self, -np.inf, probes @ vectors.T)]
        )
        top_k = np.argpartition(-cosines, k, axis=1)[:, :k]
        old = nearest[probe_idx, top_k.clip(max=k - 1)]
        new = vectors[(top_k - k).clip(min=0)]
        top_cosines = cosines[probe_idx, top_k]
        nearest = np.where((top_k < k)[..., None], old, new)
    valid_idx = np.nonzero(top_cosines > -np.inf)
    columns = [
        valid_idx[0].copy(),
        top_cosines[valid_idx],
        to_list_array(nearest[valid_idx]),
    ]
    yield pa.record_batch(columns, ["probe", "cosine", "vector"])


def count_pivots_to_overlap(
    pivots: np.ndarray, query: np.ndarray, neighbours: np.ndarray
) -> np.ndarray:
    """Return, per neighbour, the smallest n for which it and ``query`` share a top-n pivot."""
    order = np.argsort(
        -np.vstack([query, neighbours]).astype(pivots.dtype) @ pivots.T, axis=1
    )
    ranks = np.arange(len(pivots))
    return 1 + np.maximum(np.argsort(order[0])[order[1:]], ranks).min(axis=1)


def find_nearest_in_tiles(
    k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield (name, other, cosine) for the top ``k`` in-tile matches per (tile, name, vector)."""
    for batch in rebatch_by_key(batches, "tile"):
        for start, end in pairwise(get_run_offsets(batch["tile"].to_numpy())):
            names = batch["name"][start:end]
            vectors = to_matrix(batch["vector"][start:end])
            cosines = vectors @ vectors.T
            n_neighbours = min(k, len(names) - 1)
            np.fill_diagonal(cosines, -np.inf)
            neighbours = np.argpartition(-cosines, n_neighbours, axis=1)[
                :, :n_neighbours
            ].ravel()
            rows = np.repeat(np.arange(len(names)), n_neighbours)
            columns = [
                names.take(rows),
                names.take(neighbours),
                cosines[rows, neighbours].astype("f4"),
            ]
            yield pa.record_batch(columns, ["name", "other", "cosine"])


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        b.slice(n, _ROWS_PER_BLOCK)
        for b in batches
        for n in range(0, len(b), _ROWS_PER_BLOCK)
    )
