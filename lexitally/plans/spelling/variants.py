"""Spelling correction and variant clustering based on an edit distance of one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions import text
from lexitally.functions.numbers import most_frequent, scalar_aggregate
from lexitally.operators.components import connected_components
from lexitally.operators.edits import find_one_edit_links, find_one_edit_matches
from lexitally.operators.joins import join_lookup
from lexitally.plans.corpus import corpus_token_counts, corpus_word_counts, word_list
from lexitally.sources.workspace import materialize


def suggest_spellings(token_counts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Suggest a correction for each lowercase ASCII word missing from ``lexicon``.

    Candidates are lexicon entries at edit distance 1. The most frequent in the text is suggested.
    """
    token_counts = materialize(token_counts)
    is_lowercase_word = text.is_word("word") & F.col("word").rlike(r"\A[a-z]+\z")
    unknown_words = token_counts.filter(is_lowercase_word).join(lexicon, "word", "anti")
    within_max_length = (
        F.length("word") <= scalar_aggregate(lexicon, F.max(F.length("word"))) + 1
    )
    candidate_counts = token_counts.join(lexicon, "word", "semi").withColumnRenamed(
        "word", "candidate"
    )
    matches = find_one_edit_matches(unknown_words.filter(within_max_length), lexicon)
    suggestions = (
        matches.join(candidate_counts, "candidate", "left")
        .fillna(0)
        .groupBy("word")
        .agg(
            F.count("*").cast("int").alias("n_candidates"),
            most_frequent("candidate").alias("suggestion"),
        )
    )
    return unknown_words.join(suggestions, "word", "left").fillna(0, ["n_candidates"])


def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corpus words missing from the lexicon, with suggested corrections."""
    lexicon = word_list(spark, data_dir, "lexicon")
    return suggest_spellings(corpus_token_counts(spark, data_dir), lexicon)


def group_spelling_variants(counts: DataFrame, min_length: int = 7) -> DataFrame:
    """Cluster words into families: the connected components of the edit-distance-1 graph.

    Words shorter than ``min_length`` remain singletons, since nearly all short words would
    otherwise form one component. Each family is labeled with its most frequent word, ``head``.
    """
    words = materialize(counts.withColumn("id", F.monotonically_increasing_id()))
    components = connected_components(
        find_one_edit_links(words.filter(F.length("word") >= min_length))
    )
    labeled_words = materialize(words.join(components, "id", "left"))
    clustered = labeled_words.filter(F.col("component").isNotNull())
    family_stats = clustered.groupBy("component").agg(
        most_frequent("word").alias("head"),
        F.count("*").alias("n_members"),
        F.sum("cnt").alias("family_cnt"),
    )
    clustered_with_stats = join_lookup(
        clustered, family_stats, "component", rows_per_key="n_members"
    )
    singletons = labeled_words.filter(F.col("component").isNull())
    return clustered_with_stats.select(
        "word", "cnt", "head", "n_members", "family_cnt"
    ).union(singletons.select("word", "cnt", "word", F.lit(1), "cnt"))


def spelling_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group corpus words with their typos and their case and punctuation variants."""
    return group_spelling_variants(corpus_word_counts(spark, data_dir))
