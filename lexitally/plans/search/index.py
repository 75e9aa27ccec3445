"""A persisted inverted index from each word to the files that contain it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitally.operators.joins import join_lookup
from lexitally.operators.ordering import add_row_index
from lexitally.operators.tokens import with_bucket
from lexitally.plans.corpus import (
    read_corpus_lines,
    compute_document_frequencies,
    count_words_per_file,
)
from lexitally.sources.workspace import materialize, new_scratch_path

INDEX_SCHEMA = "word string, block_no int, bucket int, file_ids array<bigint>, counts array<bigint>"

_MAX_FILES_IN_ONE_TASK = 2**20


def build_posting_blocks(word_counts: DataFrame, block_size: int = 128) -> DataFrame:
    """Build each word's posting list, sorted by file ID and split into blocks of ``block_size``.

    Most words need a single shuffle. To avoid skew, the postings of very common words are numbered
    across many tasks instead. No row holds more than one block.
    """
    word_counts = materialize(word_counts)
    hot_words = materialize(
        compute_document_frequencies(word_counts).filter(
            F.col("n_files") > _MAX_FILES_IN_ONE_TASK
        )
    )
    hot_postings, other_postings = (
        join_lookup(word_counts, hot_words, "word", how) for how in ("semi", "anti")
    )
    position = F.row_number().over(Window.partitionBy("word").orderBy("file_id")) - 1
    return _group_into_blocks(
        other_postings.withColumn("position", position), block_size
    ).union(
        _group_into_blocks(
            add_row_index(hot_postings, ["word"], ["file_id"], "position"), block_size
        )
    )


def _group_into_blocks(postings: DataFrame, block_size: int) -> DataFrame:
    block_no = F.call_function("div", "position", F.lit(block_size)).cast("int")
    blocks = postings.groupBy("word", block_no.alias("block_no")).agg(
        F.sort_array(F.collect_list(F.struct("file_id", "cnt"))).alias("postings")
    )
    return with_bucket(blocks).select(
        "word",
        "block_no",
        "bucket",
        F.col("postings.file_id").alias("file_ids"),
        F.col("postings.cnt").alias("counts"),
    )


def write_index(word_counts: DataFrame, path: str) -> None:
    """Write the index as Parquet, partitioned by letter bucket and sorted for data skipping."""
    blocks = build_posting_blocks(word_counts).sortWithinPartitions(
        "bucket", "word", "block_no"
    )
    blocks.write.partitionBy("bucket").parquet(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index stored at ``path``."""
    index = spark.read.schema(INDEX_SCHEMA).parquet(path)
    return index.select("word", "block_no", "bucket", "file_ids", "counts")


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus index to a scratch path and read it back."""
    path = new_scratch_path(spark, "index")
    write_index(count_words_per_file(read_corpus_lines(spark, data_dir)), path)
    return read_index(spark, path)
