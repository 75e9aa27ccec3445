"""Word counts normalized for case and surrounding punctuation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions import text
from lexitally.functions.numbers import most_frequent
from lexitally.operators.counts import count_words
from lexitally.plans.corpus import read_corpus_lines

_LETTER_MARK_OR_NUMBER = r"\p{L}\p{M}\p{N}"


def normalize_token(token: Column | str) -> Column:
    """Trim a token to its first and last Unicode letter, mark or number, and lowercase it."""
    pattern = f"(?s)[{_LETTER_MARK_OR_NUMBER}](?:.*[{_LETTER_MARK_OR_NUMBER}])?"
    return text.lower_case(F.regexp_extract(token, pattern, 0))


def count_terms(lines: DataFrame) -> DataFrame:
    """Return (term, cnt, n_spellings, top_spelling) for terms starting with m to q.

    Raw tokens are aggregated first, so normalization runs once per spelling, not per occurrence.
    """
    punctuation = f"[{text.TOKEN_CHAR}&&[^{_LETTER_MARK_OR_NUMBER}]]"
    pattern = f"(?<!{text.TOKEN_CHAR}){punctuation}*+{text.initials_pattern()}{text.TOKEN_CHAR}*"
    raw_tokens = F.explode(F.regexp_extract_all("line", F.lit(pattern), 0))
    return (
        count_words(lines.select(raw_tokens.alias("word")))
        .groupBy(normalize_token("word").alias("term"))
        .agg(
            F.sum("cnt").alias("cnt"),
            F.count("*").alias("n_spellings"),
            most_frequent("word").alias("top_spelling"),
        )
    )


def normalized_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count normalized corpus words, treating ``Me``, ``me,`` and ``(me)`` as the same term."""
    return count_terms(read_corpus_lines(spark, data_dir))
