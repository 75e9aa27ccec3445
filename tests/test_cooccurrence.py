"""Tests for tiled co-occurrence counting and matrix multiplication."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from lexitally.functions import text
from lexitally.operators import cooccurrence
from lexitally.plans.models.embeddings import find_similar_words
from lexitally.tasks import meetings
from tests.support.compare import assert_rows_equal, to_sorted_rows, create_df

WORDS = sorted(f"m{n}" for n in range(40))
LINES = [Random(n).choices([*WORDS, f"rare{n}"], k=n % 12) for n in range(600)]


def reference_pair_counts(max_distance):
    windows = (
        line[n : n + max_distance + 1] for line in LINES for n in range(len(line))
    )
    candidates = (sorted((a, b)) for a, *following in windows for b in following)
    pairs = Counter((a, b) for a, b in candidates if a != b and b in WORDS)
    totals = Counter()
    for (a, b), cnt in pairs.items():
        totals.update({a: cnt, b: cnt})
    return [
        (a, b, cnt, totals[a] * totals[b] / totals.total())
        for (a, b), cnt in pairs.items()
    ]


@pytest.fixture
def lines(spark):
    return create_df(
        spark, "line string", (None,), *((" ".join(line),) for line in LINES)
    )


def test_counts_are_independent_of_tile_size(lines, monkeypatch, as_if_large):
    monkeypatch.setattr(cooccurrence, "_MEETINGS_PER_TILE", 500)
    monkeypatch.setattr(cooccurrence, "_MEETINGS_PER_SLICE", 150)
    monkeypatch.setattr(meetings, "_TOKENS_AT_ONCE", 200)
    pairs_df = cooccurrence.count_word_cooccurrences(lines, text.tokens("line"), 3, 1)
    assert_rows_equal(pairs_df, reference_pair_counts(3))


def test_embeddings_match_full_svd_without_shuffling_a_row_per_pair(lines, rows_moved):
    vectors = np.array(
        [
            row[2]
            for row in to_sorted_rows(find_similar_words(lines, dimensions=len(WORDS)))
        ]
    )
    # Each word contributes its total and at most one pair list in each of its four tiles.
    assert rows_moved("a", "b") <= 2 * 4 * len(WORDS)

    matrix = np.zeros((len(WORDS), len(WORDS)))
    for a, b, cnt, expected_cnt in reference_pair_counts(4):
        matrix[WORDS.index(a), WORDS.index(b)] = max(
            0, np.log((cnt + 1) / (expected_cnt + 1))
        )
    singular_vectors, singular_values, _ = np.linalg.svd(matrix + matrix.T)
    expected = singular_vectors * np.sqrt(singular_values)
    expected /= np.linalg.norm(expected, axis=1, keepdims=True)
    assert vectors @ vectors.T == pytest.approx(expected @ expected.T, abs=1e-4)
