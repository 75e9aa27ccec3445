"""Split texts into pieces so that identical windows end up in pieces with the same anchor.

A window's anchor is the substring that starts at its minimizer, the position with the lowest hash
of eight bytes, as in winnowing (Schleimer, Wilkerson and Aiken, 2003). It depends only on the
window's bytes. A piece is a run of consecutive windows with the same anchor, so every window belongs
to exactly one piece.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from lexitally.llm.tasks.arrays import (
    GOLDEN_MULTIPLIER,
    uint64_prefix_keys,
    flatten_to_bytes,
    hash_bytes,
    iter_text_chunks,
)

_BYTES_AT_ONCE = 2**16
_POSITION_MASK = np.uint64(2**32 - 1)


def cut_pieces(
    window: int, anchor_length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split (key, weight, data) rows into pieces.

    Yields batches of (key, weight, start, length, anchor, n_anchors, digest), where ``n_anchors``
    is the number of positions in the piece at which its anchor was selected.
    """
    for batch in batches:
        chunk_results = []
        for chunk in iter_text_chunks(batch["data"], _BYTES_AT_ONCE):
            data, offsets = flatten_to_bytes(batch["data"][chunk])
            if np.diff(offsets).max() >= window:
                row_indices, *columns = _pieces(data, offsets, window, anchor_length)
                chunk_results.append([row_indices + chunk.start, *columns])
        if chunk_results:
            row_indices, *columns = map(
                np.concatenate, zip(*chunk_results, strict=True)
            )
            source_rows = batch.select(["key", "weight"]).take(row_indices)
            names = [
                *source_rows.schema.names,
                "start",
                "length",
                "anchor",
                "n_anchors",
                "digest",
            ]
            yield pa.record_batch([*source_rows.columns, *columns], names)


def _pieces(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    anchor_positions = _find_anchor_positions(data, window, anchor_length)
    past_last_window = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    anchor_changes = np.flatnonzero(anchor_positions[1:] != anchor_positions[:-1]) + 1
    boundaries = np.unique(np.concatenate([anchor_changes, offsets, past_last_window]))
    rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < past_last_window[rows]
    rows = rows[in_bounds]
    starts = boundaries[:-1][in_bounds]
    stops = boundaries[1:][in_bounds]
    anchors = _hash_spans(
        data, anchor_positions[starts], anchor_positions[starts] + anchor_length
    )

    # In periodic text the anchor changes position but not value. Merge such runs, up to a size limit.
    is_run_start = np.r_[True, (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])]
    block_indices = (starts - np.maximum.accumulate(starts * is_run_start)) // window
    is_run_start[1:] |= block_indices[1:] != block_indices[:-1]
    rows = rows[is_run_start]
    starts = starts[is_run_start]
    ends = stops[np.roll(is_run_start, -1)] + window - 1
    return (
        rows,
        (starts - offsets[rows]).astype(np.int32),
        (ends - starts).astype(np.int32),
        anchors[is_run_start],
        np.diff(np.flatnonzero(is_run_start), append=len(is_run_start)),
        _hash_spans(data, starts, ends),
    )


def _find_anchor_positions(
    data: np.ndarray, window: int, anchor_length: int
) -> np.ndarray:
    """Return the anchor's start position for each window, choosing the leftmost on ties."""
    prefixes = uint64_prefix_keys(data)[: len(data) - anchor_length + 1] >> 8 * max(
        0, 8 - anchor_length
    )
    minimizers = (prefixes * GOLDEN_MULTIPLIER) & ~_POSITION_MASK | np.arange(
        len(prefixes), dtype=np.uint64
    )
    n_covered = 1
    n_candidates = window - anchor_length + 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_covered += step
    return (minimizers & _POSITION_MASK).view(np.int64)


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    substrings = map(
        data.tobytes().__getitem__, map(slice, starts.tolist(), ends.tolist())
    )
    return hash_bytes(substrings).view(np.int64)
