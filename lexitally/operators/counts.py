"""Word counts per line, per shard and overall, and functions to merge them.

Spark aggregates map-side before shuffling, so even a word that makes up a third of the text is
shuffled only once per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.functions import arrays, text
from lexitally.functions.numbers import coalesce_zero
from lexitally.letters import DEFAULT_LETTERS
from lexitally.operators.tokens import extract_words


def count_words(tokens: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the rows of ``tokens`` for each exact ``word``, returning (*by, word, cnt)."""
    return tokens.groupBy(*by, "word").agg(F.count("*").alias("cnt"))


def merge_counts(*count_dfs: DataFrame) -> DataFrame:
    """Sum any number of (word, cnt) DataFrames. The result can be merged again."""
    normalized = (df.select("word", F.col("cnt").cast("long")) for df in count_dfs)
    return (
        reduce(DataFrame.union, normalized)
        .groupBy("word")
        .agg(F.sum("cnt").alias("cnt"))
    )


def add_counts(counts: DataFrame, delta: DataFrame) -> DataFrame:
    """Return the updated ``cnt`` for the keys in ``delta`` only, joining on all other columns."""
    key_cols = [name for name in delta.columns if name != "cnt"]
    joined = delta.join(
        counts.select(*key_cols, F.col("cnt").alias("before")), key_cols, "left"
    )
    return joined.select(
        *key_cols, (coalesce_zero("before") + F.col("cnt")).alias("cnt")
    )


def split_lines(df: DataFrame, text_col: str, id_cols: Sequence[str] = ()) -> DataFrame:
    """Explode multi-line text into (*id_cols, line_no, line) rows, numbered from 0."""
    return df.select(
        *id_cols, F.posexplode(text.lines(text_col)).alias("line_no", "line")
    )


def count_words_per_row(
    df: DataFrame,
    text_col: str,
    id_cols: Sequence[str] = (),
    letters: str = DEFAULT_LETTERS,
) -> DataFrame:
    """Return (*id_cols, word, cnt) per row, without a shuffle. Duplicate rows are not merged."""
    # Once sorted and space-terminated, equal words form runs such as "map map map ". Extracting
    # the runs takes linear time and, unlike a higher-order function, supports codegen.
    sorted_text = F.concat(
        F.array_join(F.sort_array(text.words(text_col, letters)), " "), F.lit(" ")
    )
    runs = F.explode(
        F.regexp_extract_all(sorted_text, F.lit(r"([^ ]++ )\1*+"), 0)
    ).alias("run")
    word = F.substring_index("run", " ", 1)
    run_length = F.call_function("div", F.octet_length("run"), F.octet_length(word) + 1)
    return df.select(*id_cols, runs).select(
        *id_cols, word.alias("word"), run_length.alias("cnt")
    )


def tally_per_line(
    df: DataFrame,
    text_col: str,
    id_cols: Sequence[str] = (),
    letters: str = DEFAULT_LETTERS,
) -> DataFrame:
    """Count words per line of a multi-line text, returning (*id_cols, line_no, word, cnt)."""
    lines = split_lines(df, text_col, id_cols)
    return count_words_per_row(lines, "line", [*id_cols, "line_no"], letters)


def tally_per_shard(
    df: DataFrame,
    text_col: str,
    shard_cols: Sequence[str],
    letters: str = DEFAULT_LETTERS,
) -> DataFrame:
    """Count words grouped by ``shard_cols``, returning (*shard_cols, word, cnt)."""
    return count_words(
        extract_words(df.select(*shard_cols, text_col), text_col, letters), shard_cols
    )


def word_counts(
    df: DataFrame, text_col: str, letters: str = DEFAULT_LETTERS
) -> DataFrame:
    """Count words across all rows, returning (word, cnt)."""
    return tally_per_shard(df, text_col, [], letters)


def letter_counts(
    df: DataFrame, text_col: str, letters: str = DEFAULT_LETTERS
) -> DataFrame:
    """Return (bucket, word, cnt) across all rows: the count job's output as a DataFrame."""
    counts = word_counts(df, text_col, letters)
    return counts.select(
        text.letter_bucket("word", letters).alias("bucket"), "word", "cnt"
    )


def count_shards_with_sizes(
    lines: DataFrame,
    line_col: str,
    shard_cols: Sequence[str],
    letters: str = DEFAULT_LETTERS,
) -> DataFrame:
    """Compute per-shard word counts and shard sizes in a single scan.

    Returns (*shard_cols, word, cnt, n_tokens, n_line_words). Each shard has one extra summary row
    with a null word, in which ``cnt`` is the line count, ``n_tokens`` the total token count, and
    ``n_line_words`` the sum of the per-line distinct word counts.
    """
    parsed = lines.select(
        *shard_cols,
        arrays.size_or_zero(text.tokens(line_col)).alias("n_tokens"),
        arrays.prevent_inlining(
            F.coalesce(text.words(line_col, letters), F.array())
        ).alias("words"),
    )
    exploded = parsed.withColumn(
        "n_line_words", F.size(F.array_distinct("words"))
    ).select(
        *shard_cols,
        "n_tokens",
        "n_line_words",
        F.explode(F.array_append("words", F.lit(None).cast("string"))).alias("word"),
    )
    is_summary_row = F.col("word").isNull()
    return exploded.groupBy(*shard_cols, "word").agg(
        F.count("*").alias("cnt"),
        F.sum(F.when(is_summary_row, F.col("n_tokens"))).alias("n_tokens"),
        F.sum(F.when(is_summary_row, F.col("n_line_words"))).alias("n_line_words"),
    )


def count_stats(
    lines: DataFrame,
    line_col: str,
    shard_cols: Sequence[str],
    letters: str = DEFAULT_LETTERS,
) -> DataFrame:
    """Return one row showing how the letter filter and each aggregation level reduce the data."""
    return summarize_counts(
        count_words_with_sizes(lines, line_col, shard_cols, letters)
    )


def count_words_with_sizes(
    lines: DataFrame,
    line_col: str,
    shard_cols: Sequence[str],
    letters: str = DEFAULT_LETTERS,
) -> DataFrame:
    """Sum :func:`count_shards_with_sizes` across shards, adding ``n_shards`` for each word."""
    return (
        count_shards_with_sizes(lines, line_col, shard_cols, letters)
        .groupBy("word")
        .agg(
            F.count("*").alias("n_shards"),
            *(F.sum(name).alias(name) for name in ("cnt", "n_tokens", "n_line_words")),
        )
    )


def summarize_counts(counts_by_word: DataFrame) -> DataFrame:
    """Compute the :func:`count_stats` row from the output of :func:`count_words_with_sizes`."""
    is_word = F.col("word").isNotNull()
    return counts_by_word.agg(
        coalesce_zero(F.sum(F.when(~is_word, F.col("cnt")))).alias("input_lines"),
        coalesce_zero(F.sum("n_tokens")).alias("tokens"),
        coalesce_zero(F.sum(F.when(is_word, F.col("cnt")))).alias("kept_tokens"),
        coalesce_zero(F.sum("n_line_words")).alias("line_tally_rows"),
        coalesce_zero(F.sum(F.when(is_word, F.col("n_shards")))).alias(
            "shard_tally_rows"
        ),
        F.count("word").alias("distinct_words"),
    )
