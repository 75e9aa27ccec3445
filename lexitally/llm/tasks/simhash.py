"""SimHash fingerprints (Charikar, 2002) and the pigeonring filter (Qin and Xiao, 2018)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from lexitally.tasks.graphs import union_components
from lexitally.tasks.rows import get_run_offsets, rebatch_by_key

_SHINGLE_BATCH_SIZE = 2**16 - 1
_PARTS_PER_SEGMENT = 3


def compute_simhash(text: bytes, shingle_size: int, seed: int) -> int:
    """Return the signed 64-bit SimHash, a bitwise majority vote over the word shingle hashes."""
    words = text.lower().split()
    width = min(shingle_size, len(words))
    n_shingles = len(words) - width + 1
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        shifted_words = (
            words[start + i : start + i + _SHINGLE_BATCH_SIZE] for i in range(width)
        )
        shingles = map(b" ".join, zip(*shifted_words, strict=False))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), np.uint64)
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return np.packbits(2 * bit_counts > n_shingles).view(np.int64).item()


class SegmentRing:
    """Pigeonring filter that splits a 64-bit fingerprint into ``max_distance + 1`` segments.

    If two fingerprints are within Hamming distance ``max_distance``, some segment starts a chain
    whose first n segments differ in at most ``n * max_distance / n_segments`` bits, for every n.
    The first segment therefore matches exactly, and the second differs in at most one bit.
    """

    def __init__(self, max_distance: int) -> None:
        if not 0 <= max_distance < 64:
            raise ValueError("max_distance must be between 0 and 63")
        n_segments = max_distance + 1
        self.max_distance = max_distance
        self._segments = np.array_split(1 << np.arange(64, dtype=np.uint64), n_segments)
        masks = np.array([bits.sum() for bits in self._segments])
        # _chains[n - 1, start] masks n segments from start; _budgets[n - 1] is their max distance.
        self._chains = np.cumsum(
            [np.roll(masks, -n) for n in range(n_segments)], axis=0
        )
        self._budgets = np.arange(1, n_segments + 1) * max_distance // n_segments

    def bucket_masks(self) -> list[tuple[int, int]]:
        """Return the (start, mask) pairs used to bucket fingerprints.

        Two fingerprints with a valid chain from ``start`` match under at least one of its masks.
        Each mask covers the first two segments, except one part of the second that may differ.
        """
        masks = set()
        for start, next_segment in enumerate(self._segments[1:] + self._segments[:1]):
            for part in np.array_split(next_segment, _PARTS_PER_SEGMENT):
                mask = self._chains[0, start] | (next_segment.sum() - part.sum())
                masks.add((start, mask.view(np.int64).item()))
        return sorted(masks)

    def within_distance(self, xors: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the indices of XORs within their chain's thresholds and ``max_distance``."""
        candidates = np.arange(len(xors))
        for chain, threshold in zip(
            self._chains[1:-1], self._budgets[1:-1], strict=True
        ):
            candidates = candidates[
                np.bitwise_count(xors[candidates] & chain[starts[candidates]])
                <= threshold
            ]
        return candidates[np.bitwise_count(xors[candidates]) <= self.max_distance]


def link_within_tiles(
    ring: SegmentRing, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield (a, b) edges between near-duplicates in sorted (tile, start, fingerprint) rows.

    The edges form a forest over the connected components rather than listing every matching pair.
    """
    for batch in rebatch_by_key(batches, "tile"):
        fingerprints = batch["fingerprint"].to_numpy()
        starts = batch["start"].to_numpy()
        tile_offsets = get_run_offsets(batch["tile"].to_numpy())
        tile_end = np.repeat(tile_offsets[1:], np.diff(tile_offsets))
        roots = np.arange(len(batch))
        left = np.arange(len(batch))
        for gap in range(1, np.diff(tile_offsets).max()):
            left = left[left + gap < tile_end[left]]
            xors = (fingerprints[left] ^ fingerprints[left + gap]).view(np.uint64)
            matches = left[ring.within_distance(xors, starts[left])]
            roots = union_components(roots, np.stack([matches, matches + gap]))
        has_edge = fingerprints != fingerprints[roots]
        yield pa.record_batch(
            {"a": fingerprints[has_edge], "b": fingerprints[roots[has_edge]]}
        )
