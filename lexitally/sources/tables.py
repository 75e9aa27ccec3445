"""Schemas and readers for the input tables, stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lexitally.sources.sizes import repartition_if_needed

SCHEMAS = {
    "text_lines": "file_id bigint, byte_offset bigint, line string",
    "text_files": "file_id bigint, path string, source string, loaded_at timestamp, topic string",
    "raw_files": "file_name string, modified_at timestamp, content binary",
    "line_feed": (
        "message_id bigint, writer_id bigint, source string, "
        "written_at timestamp, arrived_at timestamp, line string"
    ),
    "line_edits": (
        "edit_id bigint, file_id bigint, byte_offset bigint, "
        "edited_at timestamp, kind string, line string"
    ),
    "shard_tallies": "shard_id bigint, word string, cnt int",
    "stored_runs": "run_id bigint, corpus string, started_at timestamp, exit_status int",
    "stored_lines": "run_id bigint, file_no int, line_no bigint, line string",
    "letter_sets": "set_name string, letters string",
    "word_lists": "list_name string, entry string",
    "saved_searches": "search_id bigint, terms string",
    "documents": "doc_id bigint, text string, source string",
    "conversations": "conv_id bigint, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so the optimizer knows its size."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning if needed to parallelize tokenization."""
    return repartition_if_needed(read_table(spark, data_dir, "documents"), "doc_id")
