"""Tests for linking rows within buckets, including heavily skewed buckets."""

import random
from itertools import combinations

import pyarrow as pa
import pytest

from lexitally.llm.linking import link_buckets
from lexitally.tasks.rows import rebatch_by_key
from tests.llm.support import connected_components
from tests.support.compare import to_sorted_rows, create_df

MAX_DISTANCE = 1000


def link(spark, rows, part_size):
    """Link (bucket, number) rows within ``MAX_DISTANCE``; return the links and tile rows read."""
    rows_read = spark.sparkContext.accumulator(0)

    def link_neighbours(batches):
        for batch in rebatch_by_key(batches, "tile"):
            rows_read.add(len(batch))
            batch = batch.sort_by([("tile", "ascending"), ("number", "ascending")])
            tiles = batch["tile"].to_numpy()
            numbers = batch["number"].to_numpy()
            is_near = (tiles[1:] == tiles[:-1]) & (
                numbers[1:] - numbers[:-1] <= MAX_DISTANCE
            )
            yield pa.record_batch(
                {"a": numbers[:-1][is_near], "b": numbers[1:][is_near]}
            )

    members_df = create_df(spark, "bucket bigint, number bigint", *rows)
    return (
        to_sorted_rows(link_buckets(members_df, "number", link_neighbours, part_size)),
        rows_read.value,
    )


@pytest.mark.usefixtures("as_if_large")
def test_finds_links_across_parts_of_a_split_bucket(spark):
    numbers = random.Random(0).sample(range(250 * MAX_DISTANCE), 300)
    skewed_bucket = [*numbers, *range(-200, 0), -200 - MAX_DISTANCE]
    buckets = [skewed_bucket, [10**7, 10**7 + 1, numbers[0]], [10**7 + 2]]
    links, _ = link(
        spark, [(b, n) for b, bucket in enumerate(buckets) for n in bucket], 20
    )
    pairs = (pair for bucket in buckets for pair in combinations(bucket, 2))
    near_pairs = [(a, b) for a, b in pairs if abs(a - b) <= MAX_DISTANCE]
    nodes = set().union(*buckets)
    assert connected_components(nodes, links) == connected_components(nodes, near_pairs)


def test_large_component_with_few_outliers_takes_linear_work(spark):
    numbers = [*range(MAX_DISTANCE), 10**7, 10**8]
    links, rows_read = link(spark, [(0, number) for number in numbers], part_size=20)
    assert sorted(map(len, set(connected_components(numbers, links).values()))) == [
        1,
        1,
        MAX_DISTANCE,
    ]
    assert rows_read < 4 * len(numbers)
