"""Word graph analysis: PageRank centrality and community detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions import text
from lexitally.functions.numbers import most_frequent
from lexitally.operators.communities import detect_communities
from lexitally.operators.cooccurrence import count_word_cooccurrences
from lexitally.operators.joins import join_lookup
from lexitally.operators.pagerank import pagerank
from lexitally.operators.tokens import extract_words, explode_ngrams
from lexitally.plans.corpus import read_corpus_lines
from lexitally.sources.workspace import materialize


def compute_word_pagerank(lines: DataFrame) -> DataFrame:
    """Return (word, score) from PageRank over edges linking each word to the next in its line."""
    bigrams = explode_ngrams(lines, text.words("line"), ["node", "target"])
    edges = bigrams.groupBy("node", "target").agg(F.count("*").alias("weight"))
    return pagerank(edges).withColumnRenamed("node", "word")


def word_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the words of the corpus by PageRank centrality rather than raw frequency."""
    return compute_word_pagerank(read_corpus_lines(spark, data_dir))


def detect_word_communities(
    lines: DataFrame, window_size: int = 5, min_count: int = 2, min_lift: float = 3.0
) -> DataFrame:
    """Return (community, n_members, word, strength) for every word.

    Two words share an edge if they co-occur within ``window_size`` words at least ``min_count``
    times and at least ``min_lift`` times as often as expected by chance. ``strength`` is a word's
    weighted degree, and each community is named after its highest-strength word. Isolated words
    form singleton communities.
    """
    cooccurrences = count_word_cooccurrences(
        lines, text.words("line"), window_size, min_count
    )
    edges = materialize(
        cooccurrences.filter(F.col("cnt") >= min_lift * F.col("chance"))
    )
    # A hash collision would only put the two words in the same community.
    hashed_edges = edges.select(F.xxhash64("a"), F.xxhash64("b"), "cnt").toDF(
        "a", "b", "weight"
    )
    words = extract_words(lines.select("line"), "line").distinct()
    members = materialize(
        words.withColumn("node", F.xxhash64("word"))
        .join(detect_communities(hashed_edges), "node", "left")
        .withColumn("community", F.coalesce("community", "node"))
        .fillna(0, ["strength"])
    )
    communities = members.groupBy("community").agg(
        most_frequent("word", "strength").alias("name"), F.count("*").alias("n_members")
    )
    return join_lookup(
        members, communities, "community", rows_per_key="n_members"
    ).select(F.col("name").alias("community"), "n_members", "word", "strength")


def word_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the words of the corpus into co-occurrence communities, each a candidate word list."""
    return detect_word_communities(read_corpus_lines(spark, data_dir))
