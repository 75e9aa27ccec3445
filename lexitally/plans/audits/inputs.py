"""Audit an input directory before running the count job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.sources.listing import is_skipped
from lexitally.sources.tables import read_table
from lexitally.tasks.archives import inspect_files

_AUDIT_SCHEMA = (
    "file_name string, codec string, damaged boolean, "
    "text_bytes bigint, has_bom boolean, valid_utf8 boolean, n_lines bigint"
)


def audit_files(files: DataFrame) -> DataFrame:
    """Report skip status, corruption, text size and encoding for each (file_name, content) row.

    A corrupt archive never raises an error. It is flagged as ``damaged`` and its metrics are null.
    """
    file_name = F.col("file_name")
    findings = files.select(file_name, "content").mapInArrow(
        inspect_files, _AUDIT_SCHEMA
    )
    return findings.select(
        file_name, is_skipped(file_name).alias("skipped"), *findings.columns[1:]
    )


def input_folder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which input files would be skipped, fail the job or be read with corrupt text."""
    return audit_files(read_table(spark, data_dir, "raw_files"))
