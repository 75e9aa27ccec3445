"""Export the full vocabulary, globally sorted in byte order, to files with balanced line counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.numbers import scalar_aggregate
from lexitally.operators.layout import sort_within_buckets
from lexitally.operators.ordering import add_index_from_slices, sort_into_slices
from lexitally.plans.corpus import corpus_token_counts
from lexitally.sources.count_files import (
    get_part_file_names,
    new_output,
    read_counts,
    write_bucket_files,
)
from lexitally.sources.workspace import new_scratch_path

N_EXPORT_FILES = 16


def write_balanced(counts: DataFrame, path: str, n_files: int = N_EXPORT_FILES) -> None:
    """Write (word, cnt) rows to ``n_files`` files, globally sorted by word.

    Files are split by exact row position rather than by initial or by sampled range bounds, so
    their line counts differ by at most one.
    """
    with new_output(counts.sparkSession, path) as output_dir:
        sliced = sort_into_slices(counts, ["word"])
        file_no = F.call_function(
            "div", F.col("position") * n_files, scalar_aggregate(sliced, F.count("*"))
        )
        bucketed = add_index_from_slices(sliced, [], "position").withColumn(
            "bucket", file_no
        )
        sorted_counts = sort_within_buckets(bucketed.repartitionByRange("position"))
        write_bucket_files(sorted_counts, output_dir, get_part_file_names(n_files))


def balanced_vocabulary_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the counts of all tokens in the corpus and return the lines of the output files."""
    output_path = new_scratch_path(spark, "vocabulary")
    write_balanced(corpus_token_counts(spark, data_dir), output_path)
    written_counts = read_counts(spark, output_path, numbered=True)
    return written_counts.select(
        F.col("word").alias("token"), "cnt", "file_no", "line_no"
    )
