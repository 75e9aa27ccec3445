"""Helpers for grouping and deduplicating rows by key within a task's batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def drop_nearby_copies(
    key: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch on the integer column ``key``."""
    for batch in batches:
        _, first_rows = np.unique(batch[key].to_numpy(), return_index=True)
        yield batch.take(first_rows)


def get_run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end of the last run."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by the integer column ``key`` so that no group spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_group_start = get_run_offsets(batch[key].to_numpy())[-2]
        pending = [batch.slice(last_group_start)]
        if last_group_start:
            yield batch.slice(0, last_group_start)
    yield from pending


def cogroup_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """Yield (all build rows, a batch of probe rows) per block from rows sorted by (block, guest).

    ``guest`` flags the probe side. All probe batches of a block share the same build-side object.
    """
    block, build_side = None, []
    for batch in filter(len, batches):
        offsets = get_run_offsets(
            2 * batch["block"].to_numpy() + batch["guest"].to_numpy()
        )
        for rows in (batch[start:end] for start, end in pairwise(offsets)):
            if rows["block"][0].as_py() != block:
                block, build_side = rows["block"][0].as_py(), []
            if not rows["guest"][0].as_py():
                build_side = [pa.concat_batches([*build_side, rows])]
            elif build_side:
                yield build_side[0], rows


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges with the given starts and lengths."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - np.cumsum(lengths) + lengths, lengths
    )


def split_by_cost(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Split items into contiguous slices, each costing at most ``budget`` plus its last item."""
    return (
        slice(*bounds)
        for bounds in pairwise(get_run_offsets((np.cumsum(costs) - costs) // budget))
    )
