"""Remove long duplicated substrings (Lee et al., 2022) using merged suffix structures.

An index of the whole corpus would not fit on one machine, and almost all of it would go unused.
Instead, texts are split into pieces such that identical windows have the same *anchor*. Only pieces
with the same anchor can share a window, so they are shuffled to the same task, with identical pieces
deduplicated into one weighted piece. The task merges the Burrows-Wheeler transforms of their shards
to find the repeated intervals.

If an anchor has too many pieces, they are split recursively with longer anchors. In the worst case
the anchor is the whole window and has a single piece, so group size is bounded without truncation.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitally.llm.rows import (
    join_document_results,
    document_key,
    text_or_empty,
    unpack_rows,
)
from lexitally.llm.tables import read_texts
from lexitally.llm.tasks.anchors import cut_pieces
from lexitally.llm.tasks.transforms import find_repeats
from lexitally.operators.joins import join_lookup
from lexitally.operators.ordering import preceding_rows_window
from lexitally.sources.workspace import materialize

# Initial anchor length as a fraction of the window. Shorter anchors repeat by chance, for example
# in common phrases, while longer ones produce more pieces.
_ANCHOR_RATIO = 0.3
# Each recursive split divides the slack (window bytes outside the anchor) by this factor.
_NARROWING_FACTOR = 20


def remove_repeated_passages(
    docs: DataFrame, window: int = 400, max_pieces: int = 2048
) -> DataFrame:
    """Add ``removed``, the repeated (start, end) byte spans, and ``kept``, the remaining bytes.

    A byte is removed if it is part of a substring of ``window`` UTF-8 bytes that also occurs at
    another position, in the same row or a different one. All occurrences are removed, so duplicate
    rows lose all their text unless it is shorter than a window. Spans are maximal and sorted. They
    may split a multi-byte character, which is why ``kept`` is binary. A null text is treated as
    empty, and ids do not affect the result.

    ``max_pieces`` limits the number of distinct pieces merged per anchor, which bounds task memory.
    It does not affect the result.
    """
    if window < 1 or max_pieces < 1:
        raise ValueError("window and max_pieces must be at least 1")
    texts = docs.select(
        document_key().alias("key"),
        F.lit(1).cast("long").alias("weight"),
        F.col("text").cast("binary").alias("data"),
    )
    slack = int((window - 1) * (1 - _ANCHOR_RATIO))
    spans = materialize(
        _merge_spans(_find_repeated_spans(texts, window, slack, max_pieces))
    )
    packed = join_document_results(docs, spans).withColumns(
        {
            "removed": F.coalesce("removed", F.array()),
            "data": text_or_empty("row.text").cast("binary"),
        }
    )
    return unpack_rows(
        packed,
        removed=F.col("removed"),
        kept=_remove_spans(F.col("data"), F.col("removed")),
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, slack: int, max_pieces: int
) -> DataFrame:
    """Return the repeated (key, start, end) spans of (key, weight, data) texts.

    Spans may overlap. Anchors are ``slack`` bytes shorter than the window.
    """
    occurrences = materialize(_locate_pieces(texts, window, window - slack))
    pieces = materialize(_extract_distinct_pieces(occurrences, texts, max_pieces))
    piece_spans = (
        pieces.filter(~F.col("crowded"))
        .select("anchor", "piece", "weight", "data")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(find_repeats, window),
            pieces.select("piece").schema.add("start", "integer").add("end", "integer"),
        )
    )
    skewed_pieces = pieces.filter("crowded").select(
        F.col("piece").alias("key"), "weight", "data"
    )
    if not skewed_pieces.isEmpty():
        skewed_spans = _find_repeated_spans(
            skewed_pieces, window, slack // _NARROWING_FACTOR, max_pieces
        )
        piece_spans = piece_spans.unionByName(
            skewed_spans.withColumnRenamed("key", "piece")
        )

    joined = join_lookup(
        occurrences.select("key", "offset", "piece"), piece_spans, "piece"
    )
    return joined.select(
        "key", *((F.col("offset") + F.col(c)).alias(c) for c in ("start", "end"))
    )


def _locate_pieces(texts: DataFrame, window: int, anchor_length: int) -> DataFrame:
    """Return (key, weight, offset, length, piece) for pieces whose anchor occurs more than once."""
    passthrough_fields = (
        f"key {texts.schema['key'].dataType.simpleString()}, weight long"
    )
    schema = f"{passthrough_fields}, start int, length int, anchor long, n_anchors long, digest long"
    pieces = materialize(
        texts.mapInArrow(partial(cut_pieces, window, anchor_length), schema)
    )
    anchor_counts = pieces.groupBy("anchor").agg(
        F.sum(F.col("weight") * F.col("n_anchors")).alias("total"),
        F.count("*").alias("n_rows"),
    )
    candidates = join_lookup(
        pieces,
        anchor_counts.filter(F.col("total") > 1),
        "anchor",
        rows_per_key="n_rows",
    )
    piece_key = F.struct("anchor", "digest").alias("piece")
    return candidates.select(
        "key", "weight", F.col("start").alias("offset"), "length", piece_key
    )


def _extract_distinct_pieces(
    occurrences: DataFrame, texts: DataFrame, max_pieces: int
) -> DataFrame:
    """Return one (anchor, piece, weight, crowded, data) row per distinct piece."""
    first_occurrence = F.min(F.struct("key", "offset", "length")).alias("example")
    distinct_pieces = materialize(
        occurrences.groupBy("piece")
        .agg(F.sum("weight").alias("weight"), first_occurrence)
        .select("piece.anchor", "piece", "weight", "example.*")
    )
    piece_counts = distinct_pieces.groupBy("anchor").agg(F.count("*").alias("n_pieces"))
    skewed_anchors = piece_counts.filter(F.col("n_pieces") > max_pieces)
    is_skewed = F.isnotnull("n_pieces").alias("crowded")
    slice_request = F.struct("piece", "weight", "offset", "length", is_skewed)
    slice_requests = (
        join_lookup(
            distinct_pieces, skewed_anchors, "anchor", "left", rows_per_key="n_pieces"
        )
        .groupBy("key")
        .agg(F.collect_list(slice_request).alias("requests"))
    )
    starts = F.col("requests.offset")
    lengths = F.col("requests.length")
    slices = F.arrays_zip(
        "requests", _slice_bytes(F.col("data"), starts, lengths).alias("data")
    )
    return (
        texts.select("key", "data")
        .dropDuplicates(["key"])
        .join(slice_requests, "key")
        .select(F.inline(slices))
        .select("requests.*", "data")
        .select("piece.anchor", "piece", "weight", "crowded", "data")
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge the overlapping or adjacent spans of each text, returning (key, removed)."""
    prev_max_end = F.max("end").over(preceding_rows_window(["key"], ["start", "end"]))
    is_run_start = F.coalesce(F.col("start") > prev_max_end, F.lit(True)).cast("int")
    return (
        spans.distinct()
        .withColumn("opens", is_run_start)
        .withColumn(
            "run",
            F.sum("opens").over(Window.partitionBy("key").orderBy("start", "end")),
        )
        .groupBy("key", "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("span")).alias("removed"))
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(data))
    gaps = _slice_bytes(
        data, starts, F.zip_with(starts, ends, lambda start, end: end - start)
    )
    # array_join() only accepts strings. The casts do not modify the bytes.
    return F.array_join(gaps.cast("array<string>"), "").cast("binary")


def _slice_bytes(data: Column, starts: Column, lengths: Column) -> Column:
    def extract_slices(value: Column) -> Column:
        return F.zip_with(
            starts, lengths, lambda start, length: F.substring(value, start + 1, length)
        )

    # A binary column is copied on every read. Bind it to a lambda argument so it is read only once.
    return F.transform(F.array(data), extract_slices)[0]


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's total bytes, removed bytes, span count and SHA-256 of the kept bytes."""
    cleaned = remove_repeated_passages(read_texts(spark, data_dir))
    n_removed = F.aggregate(
        "removed", F.lit(0), lambda acc, span: acc + span.end - span.start
    )
    return cleaned.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        n_removed.cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
