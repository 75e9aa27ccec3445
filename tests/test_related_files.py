"""Test the related-file search with many blocks and too few hubs for full recall."""

import numpy as np
import pytest

from lexitally.operators.ordering import top_per_group
from lexitally.plans.search import related
from tests.support.compare import to_sorted_rows, create_df


def test_candidate_pairs_are_bounded_and_approximate_nearest_neighbors(
    spark, monkeypatch
):
    counts = np.random.default_rng(0).poisson(8 / np.arange(10, 1510), (600, 1500))
    texts = [
        " ".join(f"m{word}" for word in np.repeat(np.arange(1500), row))
        for row in counts
    ]
    lines = create_df(spark, "file_id bigint, line string", *enumerate(texts))
    calls = []
    monkeypatch.setattr(
        related,
        "top_per_group",
        lambda *args: calls.append(args) or top_per_group(*args),
    )
    monkeypatch.setattr(related, "_HUBS_PER_CHAMPION", 2, raising=False)
    monkeypatch.setattr(related, "_BLOCK_CELLS", 4000, raising=False)
    file_ids, neighbor_ids, _, cosines = zip(
        *to_sorted_rows(related.find_related_files(lines)), strict=True
    )

    vectors = counts * np.log(600 / np.count_nonzero(counts, axis=0).clip(min=1))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    exact_cosines = vectors @ vectors.T * (1 - np.eye(600))
    assert (
        len(set(zip(file_ids, neighbor_ids, strict=True))) == len(file_ids) == 5 * 600
    )
    assert cosines == pytest.approx(exact_cosines[file_ids, neighbor_ids])
    assert sum(cosines) >= 0.95 * np.sort(exact_cosines)[:, -5:].sum()
    assert (
        max(
            pairs.count()
            for pairs, group_cols, *_ in calls
            if group_cols == ["file_id"]
        )
        <= 30 * 600
    )
