"""Convert between Arrow batches and flat NumPy arrays in bounded-size chunks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from lexitally.tasks.rows import get_run_offsets

# 2**64 divided by the golden ratio: an odd multiplier that distributes values evenly.
GOLDEN_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the slices of ``data`` between consecutive offsets as a zero-copy binary array."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def uint64_prefix_keys(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each position as a big-endian uint64, preserving sort order."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,))


def hash_bytes(values: Iterable[bytes]) -> np.ndarray:
    """Return an unsigned 64-bit hash of each value."""
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def portions(offsets: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items, each at most ``chunk_size`` excluding its last item."""
    return (
        slice(*bounds)
        for bounds in pairwise(get_run_offsets(offsets[:-1] // chunk_size).tolist())
    )


def iter_text_chunks(texts: pa.Array, n_bytes: int) -> Iterator[slice]:
    """Yield slices that group whole texts into chunks of about ``n_bytes`` each."""
    return portions(flatten_to_bytes(texts)[1], n_bytes)
