"""Test the generic operators against brute-force results and under data skew."""

from collections import Counter
from itertools import combinations, product
from random import Random

import pytest
from pyspark.sql import functions as F

from lexitally.operators.communities import detect_communities
from lexitally.operators.components import connected_components
from lexitally.operators.edits import find_one_edit_links, find_one_edit_matches
from lexitally.operators.joins import join_lookup
from lexitally.operators.ordering import add_row_index
from tests.support import plain
from tests.support.compare import assert_rows_equal, to_sorted_rows, create_df


@pytest.fixture
def skewed(spark):
    """Return rows where half have key 0, a tenth have a null key and the rest are evenly spread."""
    key = F.when(F.col("id") % 2 == 0, 0).when(
        F.col("id") % 10 != 1, F.col("id") % 1000
    )
    return spark.range(8000, numPartitions=16).select(key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_matches_regular_join(spark, as_if_large, skewed, how):
    lookup = create_df(
        spark, "key bigint, value int", (0, 1), (0, 2), (3, 3), (None, 4), (-1, 5)
    )
    assert_rows_equal(
        join_lookup(skewed, lookup, "key", how),
        to_sorted_rows(skewed.join(lookup, "key", how)),
    )


def test_hot_key_is_distributed_across_partitions(
    spark, as_if_large, configure, skewed
):
    configure({"spark.sql.shuffle.partitions": 8})
    key = F.when(F.col("id") < 4000, 0).otherwise(F.col("id") % 1000)
    single_partition_df = spark.range(8000, numPartitions=1).withColumn("key", key)
    for df in (skewed, single_partition_df):
        joined = join_lookup(df, spark.range(1000).toDF("key"), "key", "left")
        partition_sizes = joined.groupBy(F.spark_partition_id()).count()
        assert partition_sizes.agg(F.max("count")).first()[0] < 8000 / 4


def test_row_index_of_skewed_group_spans_partitions(spark, as_if_large):
    rows = [("hot", n * n) for n in range(500)] + [
        (f"cold {n // 2}", -n) for n in range(100)
    ]
    df = create_df(spark, "name string, value int", *Random(0).sample(rows, len(rows)))
    expected = [
        (*row, sum(other[0] == row[0] and other < row for other in rows))
        for row in rows
    ]
    assert_rows_equal(add_row_index(df, ["name"], ["value"], "position"), expected)


@pytest.fixture(scope="module")
def similar_words():
    """Return all short words over a tiny alphabet, plus long words edited near chunk boundaries."""
    rng = Random(3)
    words = {"".join(chars) for n in (1, 2, 3) for chars in product("aé😀", repeat=n)}
    for length in (47, 48, 49, 96, 150):
        base = "".join(rng.choices("abé", k=length))
        for n in {0, 1, 46, 47, 48, 49, 95, 96, length - 1} & set(range(length)):
            words |= {
                base,
                *(
                    base[:n] + replacement + base[n + 1 :]
                    for replacement in ("", "x", "x" + base[n])
                ),
            }
    return sorted(words)


def test_one_edit_matches_equal_brute_force_pairs(spark, similar_words):
    words = create_df(spark, "word string", *zip(similar_words))
    expected = [
        pair
        for pair in product(similar_words, repeat=2)
        if plain.is_one_edit_apart(*pair)
    ]
    assert_rows_equal(find_one_edit_matches(words, words), expected)


def test_one_edit_links_give_same_components_as_all_pairs(spark, similar_words):
    words = Random(4).sample(similar_words, len(similar_words) // 2)
    edges = to_sorted_rows(
        find_one_edit_links(
            create_df(spark, "id bigint, word string", *enumerate(words))
        )
    )
    expected = [
        pair for pair in combinations(words, 2) if plain.is_one_edit_apart(*pair)
    ]
    assert plain.components((words[a], words[b]) for a, b in edges) == plain.components(
        expected
    )


def test_connected_components_on_chain_star_and_random_graphs(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rng = Random(5)
    edges = [(n, n + 1) for n in range(300)] + [(-1, n) for n in range(1000, 1300)]
    edges += [tuple(rng.sample(range(2000, 2400), 2)) for _ in range(200)] * 2
    assignments = to_sorted_rows(
        connected_components(create_df(spark, "a bigint, b bigint", *edges))
    )
    assert len(assignments) == len({node for edge in edges for node in edge})
    assert plain.components(assignments) == plain.components(edges)
    assert len({component for _, component in assignments}) == len(
        plain.components(edges)
    )


def test_communities_match_with_and_without_broadcast(spark, request):
    cliques = [range(start, start + 6) for start in (0, 10, 20)]
    edges = [(*pair, 3) for clique in cliques for pair in combinations(clique, 2)]
    edges_df = create_df(
        spark, "a bigint, b bigint, weight bigint", *edges, (0, 10, 1), (10, 20, 1)
    )
    assignments = to_sorted_rows(detect_communities(edges_df))
    assert plain.components(row[:2] for row in assignments) == set(
        map(frozenset, cliques)
    )
    request.getfixturevalue("as_if_large")
    assert_rows_equal(detect_communities(edges_df), assignments)


def test_communities_converge_to_local_modularity_optimum(spark):
    rng = Random(2)
    edges = [
        (a, b)
        for a, b in combinations(range(60), 2)
        if rng.random() < 0.5 ** abs(a - b)
    ]
    edges_df = create_df(
        spark, "a bigint, b bigint, weight bigint", *((*edge, 1) for edge in edges)
    )
    assignments = {
        node: rest
        for node, *rest in to_sorted_rows(detect_communities(edges_df, tolerance=0))
    }
    for node, (current_community, degree) in assignments.items():
        neighbor_communities = [
            assignments[a + b - node][0] for a, b in edges if node in (a, b)
        ]
        volumes = Counter()
        for other, (community, other_degree) in assignments.items():
            volumes[community] += other_degree * (other != node)
        gains = {
            c: neighbor_communities.count(c) - degree * v / (2 * len(edges))
            for c, v in volumes.items()
        }
        assert (
            gains[current_community]
            >= max(gains[community] for community in neighbor_communities) - 1e-6
        )
