"""Transformations from text rows to token rows. None of them requires a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.functions import arrays, text
from lexitally.letters import DEFAULT_LETTERS


def tokenize(df: DataFrame, text_col: str) -> DataFrame:
    """Explode ``text_col`` into one ``word`` row per token, keeping the other columns."""
    return df.select(
        *_other_columns(df, text_col), F.explode(text.tokens(text_col)).alias("word")
    )


def filter_by_initial(tokens: DataFrame, letters: str = DEFAULT_LETTERS) -> DataFrame:
    """Keep the rows whose ``word`` starts with one of ``letters``, ignoring case."""
    return tokens.filter(text.is_word("word", letters))


def extract_words(
    df: DataFrame, text_col: str, letters: str = DEFAULT_LETTERS
) -> DataFrame:
    """Combine :func:`tokenize` and :func:`filter_by_initial` in a single, faster step."""
    words = F.explode(text.words(text_col, letters))
    return df.select(*_other_columns(df, text_col), words.alias("word"))


def with_bucket(df: DataFrame, letters: str = DEFAULT_LETTERS) -> DataFrame:
    """Add ``bucket``: the index in ``letters`` of the first letter of ``word``, or null."""
    return df.withColumn("bucket", text.letter_bucket("word", letters))


def explode_tokens_with_context(
    df: DataFrame, tokens: Column, id_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode ``tokens`` into (*id_cols, tokens, pos, token) rows that retain the full array.

    Drop the ``tokens`` column before any shuffle. Until then the array is shared, not copied.
    """
    lines = df.select(*id_cols, arrays.prevent_inlining(tokens).alias("tokens"))
    return lines.select("*", F.posexplode("tokens").alias("pos", "token"))


def explode_ngrams(
    df: DataFrame, tokens: Column, output_cols: Sequence[str]
) -> DataFrame:
    """Return the n-gram starting at each token as ``output_cols``, null-padded past the end."""
    first_col, *next_cols = output_cols
    return explode_tokens_with_context(df, tokens).select(
        F.col("token").alias(first_col),
        *(
            F.get("tokens", F.col("pos") + n).alias(name)
            for n, name in enumerate(next_cols, 1)
        ),
    )


def _other_columns(df: DataFrame, excluded_col: str) -> list[str]:
    return [name for name in df.columns if name != excluded_col]
