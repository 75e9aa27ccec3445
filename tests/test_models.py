"""Test models with no SQL equivalent against brute-force results or known synthetic themes."""

import math
from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lexitally.catalog import QUERIES
from lexitally.operators.pagerank import pagerank
from lexitally.plans.corpus import count_words_per_file
from lexitally.plans.models.embeddings import find_similar_words
from lexitally.plans.models.topics import fit_topic_model
from lexitally.sources.workspace import materialize
from tests.support import made_up, plain
from tests.support.compare import assert_rows_equal, to_sorted_rows, create_df

N_THEMES = 8


@pytest.fixture(scope="module")
def themed_dir(tmp_path_factory):
    """Write synthetic files with theme ``file_id % 8``. Words like ``m3-17`` belong to theme 3."""
    rng = Random(11)

    def generate_line(theme):
        theme_words = [f"m{theme}-{rng.randrange(25)}" for _ in range(5)]
        return " ".join(
            rng.sample([*theme_words, "of", "the", f"p{rng.randrange(30)}"], 8)
        )

    lines = [
        (n, offset, generate_line(n % N_THEMES))
        for n in range(160)
        for offset in range(12)
    ]
    edge_cases = [
        (200, 0, None),
        (201, 0, "of"),
        (202, 0, "quaint"),
        *[(203, 0, "monologue")] * 20,
    ]
    return made_up.write_tables(
        tmp_path_factory.mktemp("themed"), text_lines=lines + edge_cases
    )


def get_word_theme(word):
    return int(word[1]) if "-" in word else None


def compute_purity(pairs):
    """Return the fraction of (group, label) pairs that have their group's most common label."""
    groups = defaultdict(Counter)
    for group, label in pairs:
        groups[group][label] += 1
    return sum(max(group.values()) for group in groups.values()) / len(pairs)


def reference_pagerank(nodes, edges, iterations):
    out_weights = Counter(node for node, _ in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in out_weights
        )
        contribs = Counter()
        for node, target in edges:
            contribs[target] += scores[node] / out_weights[node]
        scores = {
            n: 0.15 / len(nodes) + 0.85 * (contribs[n] + dangling_mass / len(nodes))
            for n in nodes
        }
    return scores.items()


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_word_centrality(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    lines = [plain.words(line) for *_, line in plain.read_rows(data_dir, "text_lines")]
    edges = [edge for words in lines for edge in pairwise(words)]
    expected = reference_pagerank(
        {word for words in lines for word in words}, edges, 20
    )
    assert_rows_equal(QUERIES["word_centrality"](spark, data_dir), expected)


def test_pagerank_with_skewed_hub_and_no_dangling_nodes(spark, as_if_large):
    edges = [(0, n) for n in range(40)] + [(n, n // 2) for n in range(1, 50)]
    edges_df = create_df(
        spark, "node int, target int, weight int", *((*edge, 1) for edge in edges)
    )
    assert_rows_equal(
        pagerank(edges_df, iterations=5), reference_pagerank(range(50), edges, 5)
    )


def reference_tf_idf(data_dir, min_files=5):
    term_freqs = defaultdict(Counter)
    for file_id, _, line in plain.read_rows(data_dir, "text_lines"):
        term_freqs[file_id].update(plain.words(line))
    doc_freq = Counter(word for tf in term_freqs.values() for word in tf)
    idf = {
        word: math.log(len(term_freqs) / n)
        for word, n in doc_freq.items()
        if n >= min_files
    }
    vectors = {
        n: np.array([tf[w] * idf[w] for w in idf]) for n, tf in term_freqs.items()
    }
    return {
        n: vector / np.linalg.norm(vector)
        for n, vector in vectors.items()
        if vector.any()
    }


@pytest.mark.parametrize("tables", ["larger_dir", "odd_dir"])
def test_related_files_approximate_exact_nearest_neighbors(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    vectors = reference_tf_idf(data_dir, min_files=1)
    neighbors = defaultdict(list)
    for file_id, other_id, rank, cosine in to_sorted_rows(
        QUERIES["related_files"](spark, data_dir)
    ):
        assert file_id != other_id and cosine == pytest.approx(
            vectors[file_id] @ vectors[other_id]
        )
        neighbors[file_id].append((-round(cosine, 6), other_id, rank))
    for rows in neighbors.values():
        assert [rank for *_, rank in sorted(rows)] == [1, 2, 3, 4, 5][: len(rows)]

    points = np.array(list(vectors.values()))
    top_cosines = np.sort(points @ points.T * (1 - np.eye(len(points))))[:, -5:]
    assert set(neighbors) == {
        n for n, row in zip(vectors, top_cosines, strict=True) if row.any()
    }
    assert (
        -sum(row[0] for rows in neighbors.values() for row in rows)
        >= 0.93 * top_cosines.sum()
    )


def cluster_and_validate(spark, data_dir):
    vectors = reference_tf_idf(data_dir)
    file_ids, clusters, distances = zip(
        *to_sorted_rows(QUERIES["file_clusters"](spark, data_dir))
    )
    assert list(file_ids) == sorted(vectors)
    points = np.array([vectors[n] for n in file_ids])
    labels = np.array(clusters)
    centroid_dists = {
        c: ((points - points[labels == c].mean(0)) ** 2).sum(1) for c in set(clusters)
    }
    assert distances == pytest.approx(
        [centroid_dists[c][n] for n, c in enumerate(clusters)], abs=1e-9
    )
    assert (
        np.mean(
            np.array(distances) <= np.min(list(centroid_dists.values()), axis=0) + 1e-9
        )
        >= 0.98
    )
    assert set(clusters) <= set(range(8))
    assert len(set(clusters)) >= min(8, len(np.unique(points.round(9), axis=0)))
    return dict(zip(file_ids, clusters, strict=True))


def test_clusters_recover_themes(spark, themed_dir):
    clusters = cluster_and_validate(spark, themed_dir)
    assert compute_purity([(clusters[n], n % N_THEMES) for n in range(160)]) > 0.95


def test_clusters_on_edge_cases(spark, odd_dir, as_if_large):
    cluster_and_validate(spark, odd_dir)


@pytest.mark.parametrize("n_different", [1, 8])
def test_clusters_when_most_files_are_duplicates(spark, tmp_path, n_different):
    texts = [
        "zebra",
        *["map note"] * 200,
        *("map note" + " note" * n for n in range(n_different)),
    ]
    lines = [(n, 0, text) for n, text in enumerate(texts)]
    cluster_and_validate(spark, made_up.write_tables(tmp_path, text_lines=lines))


def test_communities_recover_themes(spark, themed_dir):
    rows = to_sorted_rows(QUERIES["word_communities"](spark, themed_dir))
    community_by_word = {word: community for community, _, word, _ in rows}
    sizes = Counter(community_by_word.values())
    counts = plain.count(line for *_, line in plain.read_rows(themed_dir, "text_lines"))
    assert len(rows) == len(counts) and community_by_word.keys() == counts.keys()
    assert all(
        community_by_word[name] == name and sizes[name] == size
        for name, size, _, _ in rows
    )
    label_pairs = [
        (name, get_word_theme(word))
        for word, name in community_by_word.items()
        if "-" in word
    ]
    assert len(label_pairs) == 25 * N_THEMES
    assert (
        compute_purity(label_pairs) > 0.95
        and compute_purity([pair[::-1] for pair in label_pairs]) > 0.9
    )


def test_topics_recover_themes(spark, themed_dir):
    mixtures, top_words = defaultdict(dict), {}
    for file_id, topic, weight, words in to_sorted_rows(
        QUERIES["topic_model"](spark, themed_dir)
    ):
        mixtures[file_id][topic], top_words[topic] = weight, words
    assert set(mixtures) == {*range(160), 201, 202, 203}
    assert all(
        sum(weights.values()) == pytest.approx(1) for weights in mixtures.values()
    )
    dominant_topics = {n: max(mixtures[n], key=mixtures[n].get) for n in range(160)}
    assert (
        compute_purity([(topic, n % N_THEMES) for n, topic in dominant_topics.items()])
        > 0.95
    )
    theme_matches = [
        get_word_theme(w) == n % N_THEMES
        for n, t in dominant_topics.items()
        for w in top_words[t]
    ]
    assert np.mean(theme_matches) > 0.95


def test_similar_words_are_nearest_neighbors_with_same_theme(spark, themed_dir):
    rows = to_sorted_rows(QUERIES["word_vectors"](spark, themed_dir))
    vectors = {word: np.array(vector) for word, _, vector, _, _ in rows}
    counts = plain.count(line for *_, line in plain.read_rows(themed_dir, "text_lines"))
    assert set(vectors) == {word for word, cnt in counts.items() if cnt >= 10} - {
        "monologue"
    }
    for word, cnt, _, neighbors, similarities in rows:
        cosines = {other: vectors[word] @ vector for other, vector in vectors.items()}
        assert cnt == counts[word] and cosines.pop(word) == pytest.approx(1, abs=1e-4)
        assert similarities == pytest.approx(
            [cosines[other] for other in neighbors], abs=1e-4
        )
        assert similarities == pytest.approx(sorted(cosines.values())[:-6:-1], abs=1e-4)
    pairs = [(row[0], other) for row in rows if "-" in row[0] for other in row[3]]
    assert (
        np.mean(
            [get_word_theme(word) == get_word_theme(other) for word, other in pairs]
        )
        > 0.95
    )


@pytest.mark.parametrize("name", ["word_communities", "topic_model", "word_vectors"])
def test_edge_cases_produce_non_null_results(spark, odd_dir, name):
    rows = to_sorted_rows(QUERIES[name](spark, odd_dir))
    assert rows and all(value is not None for row in rows for value in row)


def test_embedding_and_topic_models_keep_rare_word_in_large_corpus(spark):
    # The rare word occurs ten times in five files, among over two million other tokens
    # that produce 600,000 rows of per-file word counts.
    rare_lines = [(-n // 2, "mrare of") for n in range(1, 11)]
    rare_lines = create_df(spark, "file_id bigint, line string", *rare_lines)
    common_line = F.lit(" ".join(f"p{n}" for n in [*range(100)] * 4))
    lines = materialize(
        rare_lines.union(spark.range(6000).withColumn("line", common_line))
    )
    assert (
        find_similar_words(lines, dimensions=4, reach=1)
        .filter("word = 'mrare'")
        .count()
        == 1
    )
    topics = fit_topic_model(count_words_per_file(lines), k=1, n_leading=200)
    assert "mrare" in topics.first().leading_words
