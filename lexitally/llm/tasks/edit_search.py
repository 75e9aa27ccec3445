"""LSH banding and candidate verification for near-duplicate search by edit distance.

Walks rarely resynchronize after many edits, so walk-based bands only find close duplicates. An edit
changes only the few character n-grams that overlap it. MinHash bands over n-grams (Broder, 1997)
therefore tolerate a given edit ratio equally well at any text length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike

from lexitally.llm.tasks.alignment import pairs_within_edit_distance
from lexitally.llm.tasks.arrays import (
    GOLDEN_MULTIPLIER,
    flatten_to_bytes,
    lengths_to_offsets,
    portions,
    splitmix64_mix,
    iter_text_chunks,
)
from lexitally.llm.tasks.walks import BAND_SAMPLES, N_SAMPLES, sample_walks
from lexitally.tasks.rows import get_run_offsets, concat_ranges, rebatch_by_key

_MAX_GRAM_WIDTH = 16
# If 56% of the n-grams are unchanged, each band matches with probability 6%, and at least one
# band matches with probability 98%.
_GRAM_BANDS = 64
_GRAMS_PER_BAND = 3
_GRAM_BATCH_SIZE = 2**15
_BYTES_AT_ONCE = 2**23
_PAIR_BATCH_SIZE = 1024
# Up to this many edits, aligning a pair costs no more than running the n-gram count filter.
_SMALL_EDIT_LIMIT = 24
MAX_BANDS = 2 * _GRAM_BANDS + N_SAMPLES // BAND_SAMPLES


@dataclass(frozen=True)
class EditBudget:
    """Maximum edit distance: the greater of ``least`` and ``share`` times the longer text's length."""

    least: int
    share: float

    def of(self, length: ArrayLike) -> np.ndarray:
        return np.maximum(self.least, np.round(self.share * length, 6).astype(np.int64))

    @property
    def gram(self) -> int:
        """The n-gram width, chosen so that over half of the n-grams are unaffected by the edits."""
        return (
            int(np.clip(round(0.55 / self.share), 1, _MAX_GRAM_WIDTH))
            if self.share
            else _MAX_GRAM_WIDTH
        )


def compute_band_keys(texts: pa.Array, budget: EditBudget, seed: int) -> pa.Array:
    """Return a list of integer band keys for each non-null text: n-gram bands, then walk bands.

    Short texts, whose budget allows a higher edit ratio, also get bands of narrower n-grams.
    """
    shape = (_GRAM_BANDS * _GRAMS_PER_BAND, 1)
    multipliers = np.random.default_rng(seed).integers(0, 2**32, shape, np.uint32) | 1
    samples = flatten_to_bytes(sample_walks(texts, seed))[0].reshape(
        len(texts), N_SAMPLES
    )
    keys = []
    for chunk in iter_text_chunks(texts, _GRAM_BATCH_SIZE):
        strings = texts[chunk].tolist()
        short_indices = [
            i
            for i, text in enumerate(strings)
            if budget.share * len(text) < budget.least
        ]
        ngram_hashes = [_hash_ngrams(text, budget.gram) for text in strings]
        ngram_hashes += [
            _hash_ngrams(strings[i], (budget.gram + 1) // 2) for i in short_indices
        ]
        wide_bands, narrow_bands = np.split(
            _compute_gram_bands(ngram_hashes, multipliers), [len(strings)]
        )
        bands = list(np.hstack([wide_bands, samples[chunk].view(f"i{BAND_SAMPLES}")]))
        for i, extra_bands in zip(short_indices, narrow_bands, strict=True):
            bands[i] = np.append(bands[i], extra_bands)
        keys += bands
    return pa.array(keys, pa.list_(pa.int64()))


def _compute_gram_bands(
    ngram_hashes: list[np.ndarray], multipliers: np.ndarray
) -> np.ndarray:
    """Return one row of MinHash band keys for each array of n-gram hashes."""
    hashes = np.concatenate(ngram_hashes)
    starts = lengths_to_offsets(list(map(len, ngram_hashes)))[:-1]
    minhashes = np.array(
        [np.minimum.reduceat(hashes * factor, starts) for factor in multipliers]
    )
    bands = (
        splitmix64_mix(minhashes.astype(np.uint64))
        .reshape(_GRAM_BANDS, _GRAMS_PER_BAND, -1)
        .sum(axis=1)
    )
    return bands.view(np.int64).T


def _hash_ngrams(text: str, width: int) -> np.ndarray:
    """Return a 32-bit hash of each character n-gram, padding texts shorter than ``width``."""
    code_points = np.frombuffer(text.ljust(width).encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    hashes = np.zeros(len(code_points) - width + 1, np.uint64)
    for shift in range(width):
        hashes += code_points[shift : shift + len(hashes)]
        hashes *= GOLDEN_MULTIPLIER
    return splitmix64_mix(hashes).astype(np.uint32)


def verify_within_tiles(
    budget: EditBudget, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield (a, b) edges from sorted (tile, band, node, group, bands, text) rows.

    The edges connect each component but do not list every matching pair. Rows with the same
    ``group`` are already known to be connected.
    """
    for batch in rebatch_by_key(batches, "tile"):
        tile_offsets = get_run_offsets(batch["tile"].to_numpy())
        for chunk in portions(
            flatten_to_bytes(batch["text"])[1][tile_offsets], _BYTES_AT_ONCE
        ):
            rows = batch[tile_offsets[chunk.start] : tile_offsets[chunk.stop]]
            nodes = rows["node"].to_numpy()
            roots = _verify_candidates(rows, budget)
            has_edge = nodes != nodes[roots]
            yield pa.record_batch({"a": nodes[has_edge], "b": nodes[roots[has_edge]]})


def _verify_candidates(tiles: pa.RecordBatch, budget: EditBudget) -> np.ndarray:
    """Verify candidate pairs and return the root row of each row's connected component.

    The first round checks one candidate per row, and each later round checks more. Alignment is
    skipped for pairs that are already connected or whose n-gram difference exceeds their budget.
    """
    texts = tiles["text"].tolist()
    roots = np.array(pc.index_in(tiles["group"], tiles["group"]))
    lengths = np.array([len(text) for text in texts])
    width = budget.gram
    max_edits = budget.of(lengths)
    get_ngrams = cache(lambda row: _hash_ngrams(texts[row], width))
    pending = _find_candidate_pairs(tiles, roots, lengths, max_edits)
    pairs_per_row = 1
    while pending.size:
        offsets = get_run_offsets(pending[0])
        selected = concat_ranges(offsets[:-1], np.diff(offsets).clip(max=pairs_per_row))
        left, right = pending[:, selected]
        limits = np.maximum(max_edits[left], max_edits[right])
        n_missing = np.zeros(len(left), np.int64)
        for start, end in pairwise(get_run_offsets(left).tolist()):
            if limits[start] > _SMALL_EDIT_LIMIT:
                candidate_ngrams = map(get_ngrams, right[start:end].tolist())
                n_missing[start:end] = _count_missing(
                    get_ngrams(int(left[start])), candidate_ngrams
                )
        # Count filter: an edit changes at most the `width` n-grams that overlap it.
        passes_filter = n_missing <= width * limits
        left = left[passes_filter]
        right = right[passes_filter]
        is_match = pairs_within_edit_distance(texts, left, right, limits[passes_filter])
        roots = _union_components(roots, left[is_match], right[is_match])
        unresolved = roots[pending[0]] != roots[pending[1]]
        unresolved[selected] = False
        pending = pending[:, unresolved]
        pairs_per_row = 3 * pairs_per_row
    return roots


def _find_candidate_pairs(
    tiles: pa.RecordBatch, roots: np.ndarray, lengths: np.ndarray, max_edits: np.ndarray
) -> np.ndarray:
    """Pair each row with earlier rows in its tile that have a similar length and a different root.

    To avoid duplicates, a pair is emitted only for the first band that its rows share.
    """
    key_offsets = tiles["bands"].offsets.to_numpy()
    keys = tiles["bands"].values.to_numpy()
    bands, candidates = tiles["band"].to_numpy(), []
    for start, end in pairwise(get_run_offsets(tiles["tile"].to_numpy()).tolist()):
        length = lengths[start:end]
        limit = max_edits[start:end]
        root = roots[start:end]
        similar_length = np.abs(length[:, None] - length) <= np.maximum(
            limit[:, None], limit
        )
        left, right = np.nonzero(similar_length & (root[:, None] != root))
        pairs = np.array([left, right], np.int32)[:, right < left]
        prior_keys = keys[key_offsets[start:end, None] + np.arange(bands[start])]
        for offset in range(0, pairs.shape[1], _PAIR_BATCH_SIZE):
            chunk = pairs[:, offset : offset + _PAIR_BATCH_SIZE]
            candidates.append(
                start
                + chunk[:, ~(prior_keys[chunk[0]] == prior_keys[chunk[1]]).any(axis=1)]
            )
    return np.hstack([np.zeros((2, 0), np.int32), *candidates])


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the given row pairs and return each row's root, the first row in its component."""
    while (roots[left] != roots[right]).any():
        a, b = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _count_missing(
    reference: np.ndarray, candidates: Iterable[np.ndarray]
) -> np.ndarray:
    """Return a close lower bound on how many of each candidate's hashes are not in ``reference``."""
    mask = min(16 << len(reference).bit_length(), 2**26) - 1
    is_missing = np.ones(mask + 1, bool)
    is_missing[reference & mask] = False
    return np.array(
        [np.count_nonzero(is_missing.take(hashes & mask)) for hashes in candidates]
    )
