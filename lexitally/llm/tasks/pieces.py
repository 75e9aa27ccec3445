"""Cached tokenization that avoids re-encoding repeated words.

The standard byte-level BPE split pattern never matches across the boundary between a word and the
whitespace after it. A text can therefore be split there, and its pieces' token ids concatenated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lexitally.llm.tasks.arrays import (
    split_bytes,
    flatten_to_bytes,
    hash_bytes,
    iter_text_chunks,
)

TOKEN_IDS_TYPE = pa.list_(pa.int32())

_BYTES_AT_ONCE = 2 * 2**20
_MAX_REMEMBERED_BYTES = 48 * 2**20
_N_CACHE_SLOTS = 2**22


class CachedPieceEncoder:
    """Encodes valid UTF-8, calling ``encode_uncached`` only for pieces missing from the cache.

    The cache is direct-mapped: a piece is looked up by its hash slot, and a collision evicts it.
    """

    def __init__(self, encode_uncached: Callable[[pa.Array], pa.ListArray]) -> None:
        self._encode_new = encode_uncached
        # Unused slots point to the empty piece.
        self._pieces = pa.array([b""], pa.binary())
        self._ids = pa.array([[]], TOKEN_IDS_TYPE)
        self._slots = np.zeros(_N_CACHE_SLOTS, np.int32)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for a null text."""
        encoded = [
            self._encode(texts[chunk])
            for chunk in iter_text_chunks(texts, _BYTES_AT_ONCE)
        ]
        return pa.chunked_array(encoded, TOKEN_IDS_TYPE).combine_chunks()

    def encode_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
        """Yield the rows in small batches, each paired with the token ids of its ``text`` column."""
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"], _BYTES_AT_ONCE):
                yield batch[chunk], self._encode(batch["text"][chunk])
        # The worker outlives the task and would otherwise retain all the memory it allocated.
        pa.default_memory_pool().release_unused()

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten_to_bytes(texts)
        is_boundary = word_end_mask(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = split_bytes(data, boundaries).dictionary_encode()
        cache_indices = self._remember(pieces.dictionary.cast(pa.binary()))
        ids_per_piece = self._ids.take(cache_indices).take(pieces.indices)
        return concat_lists(ids_per_piece, np.searchsorted(boundaries, offsets))

    def _remember(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct piece, encoding and inserting any misses."""
        if self._pieces.nbytes + self._ids.nbytes > _MAX_REMEMBERED_BYTES:
            # Frequent pieces tend to be cached first, so evict the newer half.
            half = len(self._pieces) // 2 + 1
            self._pieces, self._ids = self._pieces[:half], self._ids[:half]
            self._slots[self._slots >= half] = 0
        slots = hash_bytes(pieces.to_numpy(zero_copy_only=False)) % _N_CACHE_SLOTS
        cache_indices = self._slots[slots]
        misses = np.flatnonzero(pc.not_equal(self._pieces.take(cache_indices), pieces))
        self._slots[slots[misses]] = cache_indices[misses] = len(
            self._pieces
        ) + np.arange(len(misses))
        new_pieces = pieces.take(misses)
        self._pieces = pa.concat_arrays([self._pieces, new_pieces])
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_new(new_pieces.view(pa.string()))]
        )
        return cache_indices


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the ``lists`` between each pair of consecutive offsets into a single list."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def word_end_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets where a space or line feed definitely follows non-whitespace."""
    spaces = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    last, second_last, third_last = (
        data.take(spaces - lag, mode="clip") for lag in (1, 2, 3)
    )
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three starting with E1 to E3.
    after_word = (
        (last > 0x20)
        & (second_last != 0xC2)
        & ((third_last < 0xE1) | (third_last > 0xE3))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[after_word]] = True
    return is_boundary
