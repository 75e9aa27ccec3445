"""Repeated substring detection by merging per-shard Burrows-Wheeler transforms (BWTs).

The merge follows Holt and McMillan (2014) and Egidi and Manzini (2017). The *interleave* records
which shard supplies each row of the merged BWT, and is partitioned into *blocks* of rows with a
common prefix. Each pass refines the blocks by a longer prefix, skipping singletons. Passes double
the prefix length instead of extending it by one symbol, so a 400-byte window takes ten passes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from lexitally.llm.tasks.arrays import (
    uint64_prefix_keys,
    flatten_to_bytes,
    lengths_to_offsets,
    portions,
)
from lexitally.tasks.rows import get_run_offsets, rebatch_by_key

# Zero terminates a piece. Other symbols are byte + 1, which fits because UTF-8 never uses 255.
_END_SYMBOL = 0
_N_SHARDS = 4
# Small enough for the arrays of one merge to fit in the CPU cache.
_BYTES_PER_MERGE = 2**16


class _PartitionRefinement:
    """Sorts items into ``order`` as blocks of ties, each identified by its start offset."""

    def __init__(self, keys: np.ndarray) -> None:
        self.order = np.arange(len(keys))
        self.block_of = np.zeros(len(keys), np.int64)
        self.unsettled = np.arange(len(keys))
        self._places = np.arange(len(keys))
        self._arrange(keys)

    def split(self, keys: np.ndarray) -> None:
        """Refine the blocks using one 32-bit key per ``unsettled`` (still tied) item."""
        self._arrange(self.block_of[self.unsettled] << 32 | keys)

    def _arrange(self, keys: np.ndarray) -> None:
        # For wide keys, the stable sort only has to merge the existing ascending runs.
        permutation = np.argsort(keys, kind="stable")
        items = self.unsettled[permutation]
        run_offsets = get_run_offsets(keys[permutation])
        sizes = np.diff(run_offsets)
        self.order[self._places] = items
        self.block_of[items] = np.repeat(self._places[run_offsets[:-1]], sizes)
        is_tied = np.repeat(sizes > 1, sizes)
        self.unsettled, self._places = items[is_tied], self._places[is_tied]


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array for one shard of non-empty pieces by prefix doubling."""
    blocks = _PartitionRefinement(uint64_prefix_keys(symbols).astype(np.uint64))
    prefix_length = 8
    while len(blocks.unsettled):
        next_positions = blocks.unsettled + prefix_length
        blocks.split(
            (blocks.block_of.take(next_positions, mode="clip") + 1)
            * (next_positions < len(symbols))
        )
        prefix_length *= 2
    return blocks.order


def merge_transforms(bwts: Sequence[np.ndarray], prefix_length: int) -> np.ndarray:
    """For each row of the concatenated BWTs, return the start of its interval in the merged BWT.

    Rows share an interval if their suffixes have a common prefix of ``prefix_length`` symbols with
    no terminator. Row order within a shard is preserved; a pass only interleaves the shards.
    """
    starts = lengths_to_offsets([len(bwt) for bwt in bwts])[:-1]
    # Inverse LF mapping: the row of the suffix that starts one symbol later.
    next_row = np.concatenate(
        [
            np.argsort(bwt, kind="stable") + start
            for bwt, start in zip(bwts, starts, strict=True)
        ]
    )
    first_column = np.concatenate(bwts)[next_row].astype(np.int64)
    first_column = np.where(
        first_column == _END_SYMBOL,
        np.arange(len(first_column)),
        first_column + len(first_column),
    )

    interleave = _PartitionRefinement(first_column)
    jump_table = next_row.copy()
    for bit in f"{prefix_length:b}"[1:]:
        rows = interleave.unsettled
        rows_after_prefix = jump_table[rows]
        interleave.split(interleave.block_of[rows_after_prefix])
        jump_table[rows] = jump_table[rows_after_prefix]
        if bit == "1":
            rows = interleave.unsettled
            interleave.split(first_column[jump_table[rows]])
            jump_table[rows] = next_row[jump_table[rows]]
    return interleave.block_of


def find_repeats(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the (piece, start, end) spans covered by repeated windows.

    Input rows are (anchor, piece, weight, data), sorted by anchor. ``weight`` is the number of
    identical pieces a row represents. A window is repeated if its interval's total weight is at
    least two.
    """
    for batch in rebatch_by_key(batches, "anchor"):
        group_offsets = get_run_offsets(batch["anchor"].to_numpy())
        for chunk in portions(
            flatten_to_bytes(batch["data"])[1][group_offsets], _BYTES_PER_MERGE
        ):
            yield _find_repeats(
                batch[group_offsets[chunk.start] : group_offsets[chunk.stop]], window
            )


def _find_repeats(pieces: pa.RecordBatch, window: int) -> pa.RecordBatch:
    # Similar pieces are adjacent, so round-robin sharding separates them and keeps each sort fast.
    shard_ids = np.arange(len(pieces)) % _N_SHARDS
    pieces = pieces.take(np.argsort(shard_ids, kind="stable"))
    data, offsets = flatten_to_bytes(pieces["data"])
    symbols = np.insert(np.minimum(data, 254) + 1, offsets[1:], _END_SYMBOL)
    offsets = offsets + np.arange(len(offsets))

    bwts, positions = [], []
    for start, end in pairwise(offsets[lengths_to_offsets(np.bincount(shard_ids))]):
        suffix_array = build_suffix_array(symbols[start:end])
        bwts.append(symbols[start:end][suffix_array - 1])
        positions.append(suffix_array + start)
    interval_ids = np.empty(len(symbols), np.int64)
    interval_ids[np.concatenate(positions)] = merge_transforms(bwts, window)

    piece_indices = np.repeat(np.arange(len(pieces)), np.diff(offsets))
    weights = np.bincount(interval_ids, pieces["weight"].to_numpy()[piece_indices])
    is_repeated = (weights[interval_ids] >= 2) & (
        np.arange(len(symbols)) + window < offsets[piece_indices + 1]
    )
    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    piece_starts = offsets[piece_indices[run_starts]]
    return pa.record_batch(
        {
            "piece": pieces["piece"].take(piece_indices[run_starts]),
            "start": (run_starts - piece_starts).astype(np.int32),
            "end": (run_ends - piece_starts + window - 1).astype(np.int32),
        }
    )
