"""Fit topic mixtures to word counts, one block of file parts at a time.

Parts are (file_id, ids, counts) rows. The model has an (id, probabilities) row for each word in
them: one probability per topic, then the background probability, all pre-scaled by fixed weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lexitally.tasks.matrices import to_list_array, to_matrix
from lexitally.tasks.rows import split_by_cost

_PRIOR_PSEUDOCOUNT = 0.01
# A part has converged once an iteration changes none of its topic weights by more than this.
_TOLERANCE = 0.01
_CELLS_PER_BATCH = 4096


def topic_shares(parts: pa.Table, model: pa.Table) -> pa.Table:
    """Return (id, row) for each part: its file id and its expected word count per topic."""
    probabilities = to_matrix(model["probabilities"].combine_chunks())
    rows = []
    for word_idx, counts, sizes in _iter_minibatches(parts, model):
        totals = np.add.reduceat(counts, np.cumsum(sizes) - sizes)
        rows.append(
            _fit_mixture_weights(probabilities[word_idx], counts, sizes)
            * totals[:, None]
        )
    return pa.table({"id": parts["file_id"], "row": to_list_array(np.vstack(rows))})


def topic_counts(parts: pa.Table, model: pa.Table) -> pa.Table:
    """Return (id, row) per word: its topic counts, then its log-likelihood gain over background."""
    probabilities = to_matrix(model["probabilities"].combine_chunks())
    sums = np.zeros_like(probabilities)
    width = probabilities.shape[1]
    for word_idx, counts, sizes in _iter_minibatches(parts, model):
        rows = probabilities[word_idx]
        rows[:, :-1] *= np.repeat(
            _fit_mixture_weights(rows, counts, sizes), sizes, axis=0
        )
        likelihood = rows[:, :-1].sum(axis=1) + rows[:, -1]
        rows[:, :-1] *= (counts / likelihood)[:, None]
        rows[:, -1] = counts * np.log(likelihood / rows[:, -1])
        flat_idx = word_idx.astype(np.intp)[:, None] * width + np.arange(width)
        np.add.at(sums.ravel(), flat_idx.ravel(), rows.ravel())
    return pa.table({"id": model["id"], "row": to_list_array(sums)})


def _iter_minibatches(
    parts: pa.Table, model: pa.Table
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (model row indices, word counts, part sizes) for each minibatch of parts."""
    word_idx = pc.index_in(pc.list_flatten(parts["ids"]), model["id"]).to_numpy()
    sizes = pc.list_value_length(parts["ids"]).to_numpy()
    offsets = np.append(0, np.cumsum(sizes))
    for chunk in split_by_cost(sizes, _CELLS_PER_BATCH):
        counts = pc.list_flatten(parts["counts"][chunk]).to_numpy()
        yield word_idx[offsets[chunk.start] : offsets[chunk.stop]], counts, sizes[chunk]


def _fit_mixture_weights(
    model: np.ndarray, counts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Estimate each part's topic weights with EM. Converged parts skip later iterations."""
    n_topics = model.shape[1] - 1
    weights = np.full((len(sizes), n_topics), 1 / n_topics)
    active = np.arange(len(sizes))
    while len(active):
        expected_counts = model[:, :-1] * np.repeat(weights[active], sizes, axis=0)
        expected_counts *= (counts / (expected_counts.sum(axis=1) + model[:, -1]))[
            :, None
        ]
        updated = (
            np.add.reduceat(expected_counts, np.cumsum(sizes) - sizes)
            + _PRIOR_PSEUDOCOUNT
        )
        updated /= updated.sum(axis=1, keepdims=True)
        unconverged = np.abs(updated - weights[active]).max(axis=1) > _TOLERANCE
        weights[active] = updated
        if not unconverged.all():
            row_mask = np.repeat(unconverged, sizes)
            model, counts = model[row_mask], counts[row_mask]
            active = active[unconverged]
            sizes = sizes[unconverged]
    return weights
