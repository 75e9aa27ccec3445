"""Tests for blockwise topic model training."""

from random import Random

from lexitally.plans.models import topics
from tests.support.compare import assert_rows_equal, to_sorted_rows, create_df


def test_model_is_shuffled_once_per_block_with_identical_results(
    spark, monkeypatch, rows_moved
):
    rng = Random(0)
    rows = [
        (n, f"m{n % 2}-{w}", rng.randint(1, 5)) for n in range(200) for w in range(15)
    ]
    counts_df = create_df(spark, "file_id bigint, word string, cnt bigint", *rows)
    single_block_rows = to_sorted_rows(topics.fit_topic_model(counts_df, k=2))
    assert rows_moved("probabilities") == 30

    monkeypatch.setattr(topics, "_BLOCK_CELLS", 1000)
    assert_rows_equal(topics.fit_topic_model(counts_df, k=2), single_block_rows)
    assert rows_moved("probabilities") == 3 * 30
