"""Byte-level BPE with a perfect hash lookup for whole tokens and heap-based merging as a fallback."""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence
from heapq import heapify, heappop, heappush
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, normalizers

from lexitally.llm.tasks.arrays import (
    split_bytes,
    flatten_to_bytes,
    hash_bytes,
    lengths_to_offsets,
    portions,
    splitmix64_mix,
)
from lexitally.llm.tasks.pieces import TOKEN_IDS_TYPE, concat_lists

# The published pre-tokenization pattern for these vocabularies. It matches contractions, letters,
# digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_SPLITTER = regex.compile(SPLIT_PATTERN)
_ID_BATCH_SIZE = 2**20


class PerfectHash:
    """A minimal perfect hash built by hash-and-displace (Belazzougui et al., 2009).

    Maps n distinct keys to slots 0 to n - 1. Keys are hashed into n buckets, and each bucket,
    largest first, is assigned a seed that maps its keys to free slots. Single-key buckets are
    assigned a free slot directly, encoded as a negative seed.
    """

    def __init__(self, keys: Sequence[bytes]) -> None:
        hashes = hash_bytes(keys)
        self._n_slots = len(keys)
        if len(np.unique(hashes)) < len(keys):
            raise ValueError("The keys of a perfect hash must have different hashes")
        buckets = (hashes % self._n_slots).astype(np.int64)
        sizes = np.bincount(buckets)[buckets]
        self._seeds = np.zeros(len(keys), np.int64)
        is_free = np.ones(len(keys), bool)
        for size in range(sizes.max(), 1, -1):
            key_indices = np.flatnonzero(sizes == size)
            pending = key_indices[np.argsort(buckets[key_indices])].reshape(-1, size)
            seeds = count()
            while len(pending):
                self._seeds[buckets[pending]] = next(seeds)
                slots = self._slots(hashes[pending])
                is_first_occurrence = np.zeros(slots.shape, bool)
                is_first_occurrence.flat[np.unique(slots, return_index=True)[1]] = True
                is_placed = (is_first_occurrence & is_free[slots]).all(axis=1)
                is_free[slots[is_placed]], pending = False, pending[~is_placed]
        self._seeds[buckets[sizes == 1]] = ~np.flatnonzero(is_free)

    def slots(self, keys: Sequence[bytes]) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to the slot of some known key."""
        return self._slots(hash_bytes(keys))

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        seeds = self._seeds[hashes % self._n_slots]
        displaced = splitmix64_mix(hashes + seeds.view(np.uint64)) % self._n_slots
        return np.where(seeds < 0, ~seeds, displaced.view(np.int64))


def apply_bpe_merges(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Repeatedly merge the lowest-ranked adjacent pair, leftmost first, and return the token ids.

    Parts form a linked list indexed by byte offset. Mergeable pairs are stored in a heap, and
    entries invalidated by another merge are skipped when popped, so n bytes take O(n log n) time.
    """
    size, get_rank = len(word), ranks.get
    ends = list(range(1, size + 2))
    previous = list(range(-1, size))
    heap = [
        (r, i, i + 2)
        for i in range(size - 1)
        if (r := get_rank(word[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], previous[end] = end, 0, start
        if start and (rank := get_rank(word[previous[start] : end])) is not None:
            heappush(heap, (rank, previous[start], end))
        if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
            heappush(heap, (rank, start, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends[:size]) if end]


def _get_newer_unicode_characters() -> frozenset[str]:
    """Return the letters and digits that tokenizer libraries on older Unicode treat as symbols."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    alphanumerics = "".join(regex.findall(r"[\p{L}\p{N}]+", all_chars))
    return frozenset(
        normalizers.Replace(Regex(r"[\p{L}\p{N}]+"), "").normalize_str(alphanumerics)
    )


class Vocabulary:
    """A byte-level BPE vocabulary in which each token's rank is also its id."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        self._too_recent = _get_newer_unicode_characters()
        self._hash = PerfectHash(list(ranks))
        self._id_in_slot = np.empty(len(ranks), np.int32)
        self._id_in_slot[self._hash.slots(list(ranks))] = list(ranks.values())
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, encoding each match of the split pattern separately."""
        matches = list(map(self._split, texts.to_numpy(zero_copy_only=False)))
        words = list(map(str.encode, chain.from_iterable(matches)))
        candidate_ids = self._id_in_slot[self._hash.slots(words)]
        hits = pc.equal(
            self._tokens.take(candidate_ids), pa.array(words, pa.large_binary())
        )
        lookups = zip(
            words, hits.to_numpy(False).tolist(), candidate_ids.tolist(), strict=True
        )
        ids = (
            (token_id,) if hit else apply_bpe_merges(word, self._ranks)
            for word, hit, token_id in lookups
        )
        return concat_lists(
            pa.array(ids, TOKEN_IDS_TYPE), lengths_to_offsets(list(map(len, matches)))
        )

    def _split(self, text: str) -> list[str]:
        if self._too_recent.isdisjoint(text):
            return _SPLITTER.findall(text)
        masked = "".join(
            "\N{REPLACEMENT CHARACTER}" if c in self._too_recent else c for c in text
        )
        return [text[slice(*match.span())] for match in _SPLITTER.finditer(masked)]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes. Null lists are treated as empty; unknown ids raise."""
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        decoded = []
        for chunk in portions(lengths_to_offsets(lengths), _ID_BATCH_SIZE):
            tokens = self._tokens.take(ids[chunk].flatten())
            if tokens.null_count:
                raise IndexError("An id is null or not in the vocabulary")
            data, offsets = flatten_to_bytes(tokens)
            decoded.append(
                split_bytes(data, offsets[lengths_to_offsets(lengths[chunk])])
            )
        return (
            pa.chunked_array(decoded, pa.large_binary())
            .combine_chunks()
            .cast(pa.binary())
        )
