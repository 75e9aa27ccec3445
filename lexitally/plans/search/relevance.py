"""Relevance scoring: TF-IDF keyword extraction and BM25 search ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions import text
from lexitally.functions.numbers import scalar_aggregate, rounded_sort_key
from lexitally.operators.joins import join_lookup
from lexitally.operators.ordering import top_per_group
from lexitally.plans.corpus import (
    read_corpus_lines,
    compute_document_frequencies,
    count_words_per_file,
    count_distinct_files,
)
from lexitally.sources.tables import read_table
from lexitally.sources.workspace import materialize

# Standard BM25 parameters: term frequency saturation (k1) and length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75


def extract_keywords(lines: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` words of each file by TF-IDF score."""
    term_counts = materialize(count_words_per_file(lines))
    term_stats = join_lookup(
        term_counts,
        compute_document_frequencies(term_counts),
        "word",
        rows_per_key="n_files",
    )
    idf = F.ln(count_distinct_files(lines) / F.col("n_files"))
    scored = term_stats.withColumn("score", F.col("cnt") * idf)
    top_k = top_per_group(
        scored, ["file_id"], [rounded_sort_key("score").desc(), "word"], k
    )
    return top_k.select("file_id", "word", "rank", "cnt", "n_files", "score")


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five TF-IDF keywords for each file in the corpus."""
    return extract_keywords(read_corpus_lines(spark, data_dir))


def rank_files(lines: DataFrame, searches: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` files by BM25 for each (search_id, terms) row in one text scan."""
    terms = searches.select(
        "search_id", F.explode(F.array_distinct(text.tokens("terms"))).alias("word")
    )
    term_counts = materialize(_count_search_terms(lines, terms))
    file_lengths = term_counts.groupBy("file_id").agg(
        F.sum("cnt").alias("length"), F.count("*").alias("n_terms")
    )
    hits = term_counts.filter(F.col("word").isNotNull())
    term_stats = join_lookup(
        hits, compute_document_frequencies(hits), "word", rows_per_key="n_files"
    )
    term_stats = join_lookup(
        term_stats, file_lengths, "file_id", rows_per_key="n_terms"
    )

    total_files = scalar_aggregate(file_lengths, F.count("*"))
    avg_length = scalar_aggregate(file_lengths, F.avg("length"))
    doc_freq = F.col("n_files")
    term_freq = F.col("cnt")
    idf = F.log1p((total_files - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * F.col("length") / avg_length)
    weight = idf * (BM25_K1 + 1) * term_freq / (term_freq + length_norm)
    weights = materialize(term_stats.select("file_id", "word", weight.alias("weight")))

    scored = (
        join_lookup(weights, terms, "word")
        .groupBy("search_id", "file_id")
        .agg(F.sum("weight").alias("score"))
    )
    top_k = top_per_group(
        scored, ["search_id"], [rounded_sort_key("score").desc(), "file_id"], k
    )
    return top_k.select("search_id", "file_id", "rank", "score")


def _count_search_terms(lines: DataFrame, terms: DataFrame) -> DataFrame:
    """Return (file_id, word, cnt) per search term, counting other tokens under a null word."""
    tokens = lines.select(
        "file_id", F.explode_outer(text.tokens("line")).alias("token")
    )
    term_lookup = terms.select("word", F.col("word").alias("token")).distinct()
    joined = join_lookup(tokens, term_lookup, "token", "left")
    return joined.groupBy("file_id", "word").agg(F.count("token").alias("cnt"))


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most relevant corpus files for each saved search."""
    return rank_files(
        read_corpus_lines(spark, data_dir),
        read_table(spark, data_dir, "saved_searches"),
    )
