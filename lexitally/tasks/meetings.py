"""Token co-occurrence counts and per-tile operations on the symmetric co-occurrence matrix.

A token's band is its id, or its ``number``, modulo the number of bands. Each pair is stored once,
with the lower band as ``a``, in tile ``band of a * n_bands + band of b``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lexitally.tasks.matrices import to_list_array, to_matrix
from lexitally.tasks.rows import split_by_cost, get_run_offsets, cogroup_blocks

_TOKENS_AT_ONCE = 2**20
_CELLS_PER_BATCH = 512


def count_nearby(
    reach: int, n_bands: int, n_slices: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count co-occurrences in token id lists, yielding (block, a, b, cnt) lists per tile slice."""
    for lines in _coalesce_batches(batches):
        a, b, counts = _count_cooccurrences(lines, reach, n_bands)
        blocks = (
            a % n_bands * n_bands + b % n_bands
        ) * n_slices + a // n_bands % n_slices
        order = np.argsort(blocks, kind="stable")
        for start, end in pairwise(get_run_offsets(blocks[order])):
            lists = (
                to_list_array(column[order[start:end]][None])
                for column in (a, b, counts)
            )
            yield pa.record_batch(
                [[blocks[order[start]]], *lists], ["block", "a", "b", "cnt"]
            )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.ListArray]:
    buffer, n_tokens = [], 0
    for batch in batches:
        lines = batch.column(0).drop_null()
        lengths = lines.value_lengths().to_numpy()
        for chunk in split_by_cost(lengths, _TOKENS_AT_ONCE // 4):
            buffer.append(lines[chunk])
            n_tokens += lengths[chunk].sum()
            if n_tokens >= _TOKENS_AT_ONCE:
                yield pa.concat_arrays(buffer)
                buffer, n_tokens = [], 0
    if buffer:
        yield pa.concat_arrays(buffer)


def _count_cooccurrences(
    lines: pa.ListArray, reach: int, n_bands: int
) -> tuple[np.ndarray, ...]:
    tokens = lines.flatten()
    # Pad positions between lines so that no context window crosses a line boundary.
    padding = reach * np.repeat(np.arange(len(lines)), lines.value_lengths())
    positions = (np.arange(len(tokens)) + padding)[np.asarray(tokens.is_valid())]
    ids, codes = np.unique(tokens.drop_null().to_numpy(), return_inverse=True)
    band_order = np.argsort(ids % n_bands, kind="stable")
    ids = ids[band_order]
    codes = np.argsort(band_order)[codes]
    pairs = [codes[:0]]
    for lag in range(1, reach + 1):
        is_pair = (positions[lag:] - positions[:-lag] <= reach) & (
            codes[lag:] != codes[:-lag]
        )
        left = codes[:-lag][is_pair]
        right = codes[lag:][is_pair]
        pairs.append(np.minimum(left, right) << 32 | np.maximum(left, right))
    pairs, counts = np.unique(np.concatenate(pairs), return_counts=True)
    return ids[pairs >> 32], ids[pairs & 0xFFFFFFFF], counts


def merge_meetings(
    n_slices: int, partial_counts: pa.Table, id_mapping: pa.Table
) -> pa.Table:
    """Sum the partial counts of one slice into a (block, a, b, cnt) row per token number ``a``."""
    ids, numbers = (pc.list_flatten(id_mapping[name]) for name in ("id", "number"))
    a, b = (
        pc.index_in(pc.list_flatten(partial_counts[c]), ids).fill_null(-1).to_numpy()
        for c in "ab"
    )
    in_vocab = (a >= 0) & (b >= 0)
    numbers = numbers.to_numpy()
    pairs = numbers[a[in_vocab]] << 32 | numbers[b[in_vocab]]
    order = np.argsort(pairs)
    starts = get_run_offsets(pairs[order])[:-1]
    counts = np.add.reduceat(
        pc.list_flatten(partial_counts["cnt"]).to_numpy()[in_vocab][order], starts
    )
    a, b = np.divmod(pairs[order[starts]], 2**32)
    offsets = get_run_offsets(a).astype(np.int32)
    return pa.table(
        {
            "block": np.repeat(
                partial_counts["block"][:1].to_numpy() // n_slices, len(offsets) - 1
            ),
            "a": a[offsets[:-1]],
            "b": pa.ListArray.from_arrays(offsets, pa.array(b).cast(pa.int32())),
            "cnt": pa.ListArray.from_arrays(offsets, counts),
        }
    )


def add_chances(
    n_bands: int, grand_total: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield (block, a, b, cnt, chance), where ``chance`` is the expected count under independence.

    Each tile's (number, total) marginals are the build side and its pairs are the probe side.
    """
    cached_marginals = None
    for marginals, pairs in cogroup_blocks(batches):
        tile = marginals["block"][0].as_py()
        if marginals is not cached_marginals:
            local_idx = _places(marginals["number"], tile, n_bands)
            cached_marginals, totals = marginals, np.bincount(
                local_idx, marginals["total"].to_numpy()
            )
        a, b = (
            totals[_places(col, tile, n_bands)]
            for col in (pairs["a"], pairs["b"].flatten())
        )
        offsets = pairs["b"].offsets.to_numpy()
        expected_counts = np.repeat(a, np.diff(offsets)) * (b / grand_total)
        lists = pa.ListArray.from_arrays(offsets - offsets[0], expected_counts)
        yield pairs.select(["block", "a", "b", "cnt"]).append_column("chance", lists)


def multiply_tile(n_bands: int, cells: pa.Table, factor: pa.Table) -> pa.Table:
    """Multiply an (a, b, values) tile plus its transpose by (number, row); return (id, row)."""
    cells = cells.filter(pc.greater(pc.list_value_length(cells["b"]), 0))
    if not len(cells):
        return (
            factor.select(["number", "row"])
            .rename_columns(["id", "row"])
            .schema.empty_table()
        )
    tile = cells["block"][0].as_py()
    local_idx = _places(factor["number"], tile, n_bands)
    row_lookup = np.zeros(local_idx.max() + 1, np.intp)
    row_lookup[local_idx] = np.arange(len(local_idx))
    rows = to_matrix(factor["row"].combine_chunks())
    sums = np.zeros_like(rows)
    for batch in cells.to_batches(max_chunksize=256):
        a_idx, b_idx = (
            row_lookup[_places(col, tile, n_bands)]
            for col in (batch["a"], batch["b"].flatten())
        )
        values = batch["values"].flatten().to_numpy().astype(np.float64)
        offsets = batch["b"].offsets.to_numpy()
        for a, (start, end) in zip(
            a_idx, pairwise((offsets - offsets[0]).tolist()), strict=True
        ):
            for chunk_start in range(start, end, _CELLS_PER_BATCH):
                chunk = slice(chunk_start, min(chunk_start + _CELLS_PER_BATCH, end))
                b = b_idx[chunk]
                sums[a] += values[chunk] @ rows.take(b, axis=0)
                sums[b] += values[chunk, None] * rows[a]
    nonzero = sums.any(axis=1)
    return pa.table(
        {
            "id": factor["number"].to_numpy()[nonzero],
            "row": to_list_array(sums[nonzero]),
        }
    )


def _places(numbers: pa.Array, tile: int, n_bands: int) -> np.ndarray:
    """Map the token numbers in a tile's two bands to compact, unique tile-local indices."""
    band_offsets, bands = np.divmod(numbers.to_numpy(), n_bands)
    return 2 * band_offsets + (bands != tile // n_bands)
