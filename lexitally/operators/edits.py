"""Find words at edit distance 1 without pairwise comparison.

Deleting one character from a word gives a *deletion variant* (the ``stub`` column). Two words
differ by a substitution if and only if deleting the same position gives the same variant, and by an
insertion if and only if one is a variant of the other. All matches can therefore be found by
grouping on the variant (Mor and Fraenkel, 1982).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexitally.operators.ordering import preceding_rows_window

# The variants of an n-character word would take n * n characters. Only the segment containing the
# deletion is stored as text; the text before and after it is replaced by a digest.
_SEGMENT_LENGTH = 48


def generate_deletion_variants(words: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Return (*id_cols, stub, gap): ``word`` with position ``gap`` deleted, or intact if null."""
    is_short = F.length("word") < _SEGMENT_LENGTH
    short_words = words.filter(is_short).select(
        *id_cols, "word", F.lit(""), "word", F.lit("")
    )
    segments = _split_into_segments(words.filter(~is_short), id_cols).union(short_words)
    gap = F.col("gap")
    variant = F.concat(
        "outside", F.left("stretch", gap - 1), F.substr("stretch", gap + 1)
    )
    intact = F.concat("short_outside", "short_stretch")
    return segments.withColumn(
        "gap", F.explode(F.sequence(F.lit(0), F.length("stretch")))
    ).select(
        *id_cols,
        F.when(gap > 0, variant).otherwise(intact).alias("stub"),
        F.when(gap > 0, gap).alias("gap"),
    )


def _split_into_segments(words: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Return (*id_cols, stretch, outside, short_stretch, short_outside) per segment of long words.

    ``stretch`` is the segment and ``outside`` a digest of the rest of the word. The ``short_``
    columns split the word as if one character had already been deleted from the segment, so that it
    can match a deletion variant. Each segment is hashed once, and a digest is the XOR of the other
    segments' hashes.
    """
    pattern = F.lit(f"(?s).{{1,{_SEGMENT_LENGTH}}}")
    segments = F.arrays_zip(
        F.regexp_extract_all("word", pattern, 0).alias("own"),
        F.regexp_extract_all(F.concat(F.lit(" "), "word"), pattern, 0).alias("shifted"),
    )
    indexed = words.select(*id_cols, F.posexplode(segments).alias("number", "cut"))

    def digest(suffix_col: str) -> Column:
        parts = []
        for half in ("high", "low"):
            prefix, suffix = (
                F.bit_xor(
                    F.when(F.isnotnull(col), F.xxhash64(F.lit(half), "number", col))
                ).over(preceding_rows_window(id_cols, [order]))
                for col, order in (
                    ("cut.own", F.asc("number")),
                    (suffix_col, F.desc("number")),
                )
            )
            parts += [
                F.hex(F.coalesce(prefix.bitwiseXOR(suffix), prefix, suffix)),
                F.lit(" "),
            ]
        return F.coalesce(F.concat(*parts), F.lit(""))

    return indexed.select(
        *id_cols,
        F.coalesce("cut.own", F.lit("")).alias("stretch"),
        digest("cut.own").alias("outside"),
        F.substr("cut.shifted", F.lit(2)).alias("short_stretch"),
        digest("cut.shifted").alias("short_outside"),
    )


def find_one_edit_matches(words: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return distinct (word, candidate) pairs one insertion, deletion or substitution apart."""
    candidate_variants = generate_deletion_variants(candidates, ["word"]).toDF(
        "candidate", "stub", "their_gap"
    )
    gap = F.col("gap")
    candidate_gap = F.col("their_gap")
    is_one_edit = gap.isNull() | candidate_gap.isNull() | (gap == candidate_gap)
    matches = (
        generate_deletion_variants(words, ["word"])
        .join(candidate_variants, "stub")
        .filter(is_one_edit)
    )
    return matches.select("word", "candidate").filter("word != candidate").distinct()


def find_one_edit_links(words: DataFrame) -> DataFrame:
    """Return enough (a, b) edges between word ``id`` values to connect all words one edit apart.

    Words that share a deletion variant are linked to a single hub rather than pairwise: the word
    equal to that variant if there is one, otherwise the lowest id with the same deletion position.
    The number of words per variant is bounded by the characters that can be inserted at each
    position, so the window partitions stay small.
    """
    intact_word_id = F.when(F.col("gap").isNull(), F.col("id"))
    hub = F.coalesce(
        F.min(intact_word_id).over(Window.partitionBy("stub")),
        F.min("id").over(Window.partitionBy("stub", "gap")),
    )
    edges = generate_deletion_variants(words, ["id"]).select(
        F.col("id").alias("a"), hub.alias("b")
    )
    return edges.filter(F.col("a") != F.col("b"))
