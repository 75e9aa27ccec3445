"""Word frequency analysis for large text corpora, built on PySpark.

This module exports the steps of the word count job. Reports and models are in
:mod:`lexitally.plans`, and streaming jobs are in :mod:`lexitally.streaming`.
"""

from lexitally.functions.text import initial
from lexitally.letters import DEFAULT_LETTERS
from lexitally.operators.counts import (
    count_stats,
    count_words,
    letter_counts,
    merge_counts,
    split_lines,
    tally_per_line,
    tally_per_shard,
    word_counts,
)
from lexitally.operators.layout import partition_by_initial, sort_within_buckets
from lexitally.operators.tokens import (
    extract_words,
    filter_by_initial,
    tokenize,
    with_bucket,
)
from lexitally.plans.jobs.count import run
from lexitally.plans.jobs.report import run_with_report
from lexitally.plans.jobs.tree import count_tree
from lexitally.session import build_session
from lexitally.sources.count_files import read_counts, write_counts
from lexitally.sources.text_files import read_lines

__all__ = [
    "DEFAULT_LETTERS",
    "build_session",
    "count_stats",
    "count_tree",
    "count_words",
    "extract_words",
    "filter_by_initial",
    "initial",
    "letter_counts",
    "merge_counts",
    "partition_by_initial",
    "read_counts",
    "read_lines",
    "run",
    "run_with_report",
    "sort_within_buckets",
    "split_lines",
    "tally_per_line",
    "tally_per_shard",
    "tokenize",
    "with_bucket",
    "word_counts",
    "write_counts",
]
