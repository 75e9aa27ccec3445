"""Dot products between a block of sparse (file_id, words, values) vectors and other vectors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lexitally.tasks.rows import (
    split_by_cost,
    get_run_offsets,
    concat_ranges,
    cogroup_blocks,
)

_PRODUCTS_PER_BATCH = 2**19
_MAX_DENSE_CELLS = 2**22
# Use dense multiplication for a word shared by more than one in this many vector pairs.
_DENSE_SPEEDUP = 200
_OUTPUT_COLUMNS = ["file_id", "other_file_id", "cosine"]


class _SparseVectors:
    """Sparse vectors restricted to a sorted ``vocabulary``. Each vector's words must be sorted."""

    def __init__(self, rows: pa.Table | pa.RecordBatch, vocabulary: pa.Array) -> None:
        words = (
            pc.index_in(pc.list_flatten(rows["words"]), vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        in_vocab = words >= 0
        lengths = pc.list_value_length(rows["words"]).to_numpy()
        self.ids = rows["file_id"].to_numpy()
        self.words = words[in_vocab]
        self.values = pc.list_flatten(rows["values"]).to_numpy()[in_vocab]
        self.rows = np.repeat(np.arange(len(rows)), lengths)[in_vocab]
        self.sizes = np.bincount(self.rows, minlength=len(rows))
        self._offsets = np.append(0, np.cumsum(self.sizes))
        self._keys = self.rows << 32 | self.words

    def portions(
        self, costs: np.ndarray, row_cost: int
    ) -> Iterator[tuple[slice, slice]]:
        """Yield (rows, cells) slices of whole vectors, batched by each cell's product count."""
        row_costs = np.bincount(self.rows, costs, len(self.ids)) + row_cost
        for rows in split_by_cost(row_costs, _PRODUCTS_PER_BATCH):
            yield rows, slice(self._offsets[rows.start], self._offsets[rows.stop])

    def dots(
        self, rows: np.ndarray, other: _SparseVectors, other_rows: np.ndarray
    ) -> np.ndarray:
        """Return the dot product of each row pair. Cost scales with the nonzeros in ``self``."""
        sums = np.zeros(len(rows))
        for chunk in split_by_cost(self.sizes[rows], _PRODUCTS_PER_BATCH):
            sizes = self.sizes[rows[chunk]]
            cells = concat_ranges(self._offsets[rows[chunk]], sizes)
            keys = np.repeat(other_rows[chunk], sizes) << 32 | self.words[cells]
            idx = np.searchsorted(other._keys, keys).clip(max=len(other._keys) - 1)
            products = (
                self.values[cells] * other.values[idx] * (other._keys[idx] == keys)
            )
            sums[chunk] = np.bincount(
                np.repeat(np.arange(len(sizes)), sizes), products, len(sizes)
            )
        return sums


def find_exact_neighbours(k: int, files: pa.Table, candidates: pa.Table) -> pa.Table:
    """Return (file_id, other_file_id, cosine) for each file's top ``k`` nonzero matches."""
    vocabulary = pc.list_flatten(files["words"]).unique().sort()
    left = _SparseVectors(files, vocabulary)
    right = _SparseVectors(candidates.sort_by("file_id"), vocabulary)
    results = [(left.ids[:0], left.ids[:0], np.zeros(0))]
    if not len(right.words):
        return pa.table(results[0], _OUTPUT_COLUMNS)

    n_left, n_right = (
        np.bincount(v.words, minlength=len(vocabulary)) for v in (left, right)
    )
    n_pairs, width = n_left * n_right, len(candidates)
    dense_words = np.argsort(-n_pairs)[: _MAX_DENSE_CELLS // width]
    dense_words = dense_words[
        n_pairs[dense_words] * _DENSE_SPEEDUP > len(files) * width
    ]
    # Map all remaining words to one dummy column, which is excluded from the dense product.
    columns = np.full(len(vocabulary), len(dense_words))
    columns[dense_words] = np.arange(len(dense_words))
    right_matrix = np.zeros((len(dense_words) + 1, width))
    right_matrix[columns[right.words], right.rows] = right.values
    word_order = np.argsort(right.words)
    starts = np.cumsum(n_right) - n_right
    postings = right.rows[word_order]
    weights = right.values[word_order]
    n_right[dense_words] = 0

    for rows, cells in left.portions(n_right[left.words], max(width, len(dense_words))):
        ids = left.ids[rows]
        row = left.rows[cells] - rows.start
        words = left.words[cells]
        values = left.values[cells]
        left_matrix = np.zeros((len(ids), len(dense_words) + 1))
        left_matrix[row, columns[words]] = values
        cosines = left_matrix[:, :-1] @ right_matrix[:-1]
        lengths = n_right[words]
        idx = concat_ranges(starts[words], lengths)
        pairs = np.repeat(row * width, lengths) + postings[idx]
        np.add.at(cosines.ravel(), pairs, np.repeat(values, lengths) * weights[idx])
        cosines[ids[:, None] == right.ids] = 0

        sort_keys = np.where(
            cosines > 0, np.arange(width) - np.rint(cosines * 1e6) * width, np.inf
        )
        top_k = np.argpartition(sort_keys, min(k, width - 1), axis=1)[:, :k]
        row, col = np.nonzero(np.take_along_axis(cosines, top_k, axis=1))
        results.append(
            (ids[row], right.ids[top_k[row, col]], cosines[row, top_k[row, col]])
        )
    return pa.table(
        list(map(np.concatenate, zip(*results, strict=True))), _OUTPUT_COLUMNS
    )


def shortlist(
    max_candidates: int,
    per_word: int,
    per_file: int,
    files: pa.Table,
    champion_lists: pa.Table,
) -> pa.Table:
    """Return (block, file_id, askers): each top candidate and the query files that selected it.

    Champion lists are (word, files, values) rows in descending weight order. Each file scans
    ``per_word`` postings per word, plus ``per_file`` more allocated by its squared values.
    """
    index = champion_lists.sort_by("word")
    queries = _SparseVectors(files, index["word"].combine_chunks())
    encoded = pc.list_flatten(index["files"]).combine_chunks().dictionary_encode()
    file_ids = encoded.dictionary.to_numpy()
    postings = encoded.indices.to_numpy()
    weights = pc.list_flatten(index["values"]).to_numpy()
    sizes = pc.list_value_length(index["files"]).to_numpy()
    starts = np.cumsum(sizes) - sizes
    n_scanned = np.minimum(
        sizes[queries.words], per_word + (per_file * queries.values**2).astype(np.int64)
    )

    selected = [np.zeros(0, np.int64)]
    for _, cells in queries.portions(n_scanned, 1):
        idx = concat_ranges(starts[queries.words[cells]], n_scanned[cells])
        rows, values = (
            np.repeat(arr[cells], n_scanned[cells])
            for arr in (queries.rows, queries.values)
        )
        pairs, pair_idx = np.unique(rows << 32 | postings[idx], return_inverse=True)
        rows, candidates = np.divmod(pairs, 2**32)
        scores = np.bincount(pair_idx, values * weights[idx]) * (
            queries.ids[rows] != file_ids[candidates]
        )
        # Scores never exceed 1, so this sorts by row and then by descending score.
        order = np.argsort(2 * rows - scores, kind="stable")
        offsets = get_run_offsets(rows)
        top_k = order[
            concat_ranges(offsets[:-1], np.diff(offsets).clip(max=max_candidates))
        ]
        top_k = top_k[scores[top_k] > 0]
        selected.append(candidates[top_k] << 32 | rows[top_k])

    candidates, rows = np.divmod(np.sort(np.concatenate(selected)), 2**32)
    offsets = get_run_offsets(candidates)
    return pa.table(
        {
            "block": files["block"].take(rows[offsets[:-1]]),
            "file_id": file_ids[candidates[offsets[:-1]]],
            "askers": pa.ListArray.from_arrays(
                offsets.astype(np.int32), queries.ids[rows]
            ),
        }
    )


def cosines_asked_for(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield (file_id, other_file_id, cosine) for each probe row and its ``askers`` in the block."""
    cached_build = None
    for build_rows, probe_rows in cogroup_blocks(batches):
        if build_rows is not cached_build:
            vocabulary = build_rows["words"].flatten().unique().sort()
            cached_build = build_rows
            left = _SparseVectors(build_rows, vocabulary)
        right = _SparseVectors(probe_rows, vocabulary)
        left_idx = (
            pc.index_in(probe_rows["askers"].flatten(), build_rows["file_id"])
            .to_numpy()
            .astype(np.int64)
        )
        right_idx = np.repeat(
            np.arange(len(probe_rows)), probe_rows["askers"].value_lengths()
        )
        cosines = np.zeros(len(left_idx))
        left_shorter = left.sizes[left_idx] < right.sizes[right_idx]
        cosines[left_shorter] = left.dots(
            left_idx[left_shorter], right, right_idx[left_shorter]
        )
        cosines[~left_shorter] = right.dots(
            right_idx[~left_shorter], left, left_idx[~left_shorter]
        )
        yield pa.record_batch(
            [left.ids[left_idx], right.ids[right_idx], cosines], _OUTPUT_COLUMNS
        )
