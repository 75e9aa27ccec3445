"""Keep a stored corpus and its word counts in sync with a change log of line edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.operators.counts import add_counts, word_counts
from lexitally.operators.ordering import top_per_group
from lexitally.operators.tokens import extract_words
from lexitally.plans.corpus import read_corpus_lines
from lexitally.sources.sizes import shuffle_partitions_for
from lexitally.sources.store import Store, Table
from lexitally.sources.tables import SCHEMAS, create_literal_df, read_table
from lexitally.sources.workspace import materialize, new_scratch_path

_LINE_KEY = ["file_id", "byte_offset"]

LAYOUT = Table("layout", "n_partitions int")
COUNTS = Table("counts", "word string, cnt bigint", key=("word",))
QUARANTINED_EDITS = Table("quarantined_edits", SCHEMAS["line_edits"], key=("edit_id",))


def build_lines_table(n_partitions: int) -> Table:
    """Define the lines table, hash-partitioned by file and 16 MiB byte range.

    Each row records its latest edit, and deletes are kept as tombstones, so that an older edit
    arriving out of order is ignored.
    """
    return Table(
        "lines",
        "file_id bigint, byte_offset bigint, line string, "
        "removed boolean, edited_at timestamp, edit_id bigint",
        key=tuple(_LINE_KEY),
        partition=f"pmod(xxhash64(file_id, byte_offset >> 24), {n_partitions})",
    )


def load_corpus(
    store: Store, lines: DataFrame, n_partitions: int | None = None
) -> None:
    """Initialize an empty store with the deduplicated lines and their word counts.

    Applying an edit requires reading one partition. By default, the number of partitions is derived
    from the input size.
    """
    n_partitions = n_partitions or shuffle_partitions_for(lines)
    default_edit_metadata = {
        "removed": F.lit(False),
        "edited_at": F.lit(None).cast("timestamp"),
        "edit_id": F.lit(None).cast("long"),
    }
    with store.commit(0) as commit:
        commit.append(
            LAYOUT, create_literal_df(store.spark, [(n_partitions,)], LAYOUT.schema)
        )
        stored_lines = commit.upsert(
            build_lines_table(n_partitions),
            lines.distinct().withColumns(default_edit_metadata),
        )
        commit.upsert(COUNTS, word_counts(stored_lines, "line"))


def _get_lines_table(store: Store) -> Table:
    if (layout := store.read(LAYOUT).first()) is None:
        raise RuntimeError(f"No corpus has been loaded into {store.root.uri}")
    return build_lines_table(layout.n_partitions)


def read_corpus(store: Store) -> DataFrame:
    """Return the current (file_id, byte_offset, line) rows, excluding deleted lines."""
    return (
        store.read(_get_lines_table(store))
        .filter(~F.col("removed"))
        .select(*_LINE_KEY, "line")
    )


def apply_edits(store: Store, edits: DataFrame) -> None:
    """Merge puts and deletes into the stored lines and apply the resulting word count deltas.

    The latest edit of a line wins, including across runs, so edits may be out of order or
    duplicated. Only the partitions containing edited lines are read, and only those lines are
    tokenized and written. Edits of any other kind are quarantined.
    """
    table = _get_lines_table(store)
    is_valid_kind = F.coalesce(F.col("kind").isin("put", "delete"), F.lit(False))
    changes = materialize(
        _get_effective_edits(store, table, edits.filter(is_valid_kind))
    )
    signed_lines = changes.select(
        F.stack(F.lit(2), F.lit(1), "line", F.lit(-1), "old_line")
    )
    count_deltas = (
        extract_words(signed_lines.toDF("sign", "line"), "line")
        .groupBy("word")
        .agg(F.sum("sign").alias("cnt"))
        .filter(F.col("cnt") != 0)
    )
    updated_counts = add_counts(store.read(COUNTS), count_deltas)
    with store.commit() as commit:
        commit.upsert(table, changes)
        commit.upsert(COUNTS, updated_counts, delete_if=F.col("cnt") == 0)
        commit.upsert(QUARANTINED_EDITS, edits.filter(~is_valid_kind).distinct())


def _get_effective_edits(store: Store, table: Table, edits: DataFrame) -> DataFrame:
    """Return each line's latest edit, if newer than the stored row, with the text it replaces."""
    latest_edits = top_per_group(
        edits, _LINE_KEY, [F.desc("edited_at"), F.desc("edit_id")], 1
    )
    edited_keys = edits.select(*_LINE_KEY).distinct()
    stored_lines = store.read(
        table, matching=edited_keys, only=table.partitions_of(edits)
    ).select(
        *_LINE_KEY,
        F.col("line").alias("old_line"),
        F.when(F.col("edit_id").isNotNull(), F.struct("edited_at", "edit_id")).alias(
            "old_edit"
        ),
    )
    is_newer = F.col("old_edit").isNull() | (
        F.struct("edited_at", "edit_id") > F.col("old_edit")
    )
    is_delete = F.col("kind") == "delete"
    return (
        latest_edits.join(stored_lines, _LINE_KEY, "left")
        .filter(is_newer)
        .withColumns({"line": F.when(~is_delete, F.col("line")), "removed": is_delete})
        .select(*table.columns, "old_line")
    )


def edit_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the corpus, apply the edit log, and return each word's count before and after."""
    store = Store(spark, new_scratch_path(spark, "edited"))
    load_corpus(store, read_corpus_lines(spark, data_dir))
    counts_before = store.read(COUNTS).withColumnRenamed("cnt", "cnt_before")
    apply_edits(store, read_table(spark, data_dir, "line_edits"))
    counts_after = store.read(COUNTS).withColumnRenamed("cnt", "cnt_after")
    return counts_before.join(counts_after, "word", "full").fillna(
        0, ["cnt_before", "cnt_after"]
    )
