"""Query inputs: tables stored as ``<name>.parquet`` and tokenizer vocabulary files."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lexitally.sources.sizes import repartition_if_needed

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table, repartitioning it if needed to use all cores."""
    df = spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
    return repartition_if_needed(df, df.columns[0])


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read (doc_id, text) from the documents table."""
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def get_tokenizer_path(filename: str) -> Path:
    """Return the path of a vocabulary file under the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {filename}")
    return Path(os.environ["TOKENIZER_DIR"], filename)
