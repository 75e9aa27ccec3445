"""Test the physical plan properties that the jobs rely on at scale."""

import re
import time

import pytest

from lexitally.catalog import QUERIES
from lexitally.operators.joins import prefilter_by_keys
from lexitally.plans.maintenance.incremental import extract_file_words
from lexitally.sources.listing import filter_input_files, list_input
from lexitally.sources.tables import read_documents, read_table
from lexitally.sources.text_files import read_files
from lexitally.sources.workspace import materialize
from tests.support import made_up


def get_final_plan(df):
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    final_lines, skip_depth = [], None
    for line in plan.splitlines():
        depth = re.match(r"[ :+|-]*", line).end()
        if skip_depth is not None and depth >= skip_depth:
            continue
        skip_depth = depth if "== Initial Plan ==" in line else None
        final_lines.append(line)
    return "\n".join(final_lines)


@pytest.fixture(scope="module")
def split_dir(spark, sample_dir, tmp_path_factory):
    """Write the sample documents as one file per core to mimic the layout of a large table."""
    folder = tmp_path_factory.mktemp("split")
    documents = read_table(spark, sample_dir, "documents")
    repartitioned = documents.repartition(spark.sparkContext.defaultParallelism)
    repartitioned.write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def test_single_split_table_is_repartitioned_to_default_parallelism(spark, sample_dir):
    n_partitions = read_documents(spark, sample_dir).rdd.getNumPartitions()
    assert n_partitions == spark.sparkContext.defaultParallelism


def test_old_lines_are_filtered_before_tokenizing_and_shuffling(
    spark, sample_dir, as_if_large
):
    lines = read_table(spark, sample_dir, "text_lines")
    new_files = materialize(
        lines.select("file_id").distinct().filter("file_id % 5 = 0")
    )
    plan_lines = get_final_plan(extract_file_words(lines, new_files)).splitlines()
    tokenize_idx, semi_join_idx, scan_idx = (
        max(
            n for n, plan_line in enumerate(plan_lines) if re.search(pattern, plan_line)
        )
        for pattern in (
            "regexp_extract_all",
            "BroadcastHashJoin.*LeftSemi",
            r"FileScan.*\bline#",
        )
    )
    assert tokenize_idx < semi_join_idx < scan_idx and "Exchange" not in "".join(
        plan_lines[semi_join_idx:scan_idx]
    )
    assert re.search(r"PushedFilters: \[.*file_id,\d", plan_lines[scan_idx])
    assert (
        prefilter_by_keys(lines, new_files, "file_id").count()
        == lines.filter("file_id % 5 = 0").count()
    )


def test_unsplit_files_are_numbered_without_shuffling_lines(spark, tmp_path):
    (tmp_path / "a.txt").write_text("map\nnote")
    plan = get_final_plan(
        read_files(filter_input_files(list_input(spark, str(tmp_path))), numbered=True)
    )
    assert re.findall(r"Exchange \w+\((\w+)", plan) == ["path"] and "Join" not in plan


def test_word_count_uses_one_shuffle_with_partial_aggregation_and_column_pruning(
    spark, split_dir
):
    plan = get_final_plan(QUERIES["count_words"](spark, split_dir))
    assert plan.count("Exchange") == 1
    assert re.search(
        r"hashpartitioning\(word.*\n.*\*\(1\) HashAggregate.*partial_count", plan
    )
    assert "ReadSchema: struct<text:string>" in plan


def test_line_tally_does_not_shuffle(spark, split_dir):
    assert "Exchange" not in get_final_plan(QUERIES["line_tally"](spark, split_dir))


@pytest.mark.parametrize(
    "name",
    [
        "initial_histogram",
        "volume_report",
        "top_words_per_letter",
        "top_content_words",
        "prefix_completions",
        "source_letter_cube",
        "folder_rollup",
        "file_vocabulary_profile",
        "vocabulary_growth",
        "watch_list_counts",
        "zipf_fit",
    ],
)
def test_reports_scan_corpus_once_without_python_udfs_or_cross_joins(
    spark, sample_dir, name
):
    plan = get_final_plan(QUERIES[name](spark, sample_dir))
    assert len(re.findall(r"FileScan parquet \[[^]]*\bline#", plan)) == 1
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "name",
    ["top_content_words", "prefix_completions", "file_keywords", "next_token_model"],
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, sample_dir, name):
    plan = get_final_plan(QUERIES[name](spark, sample_dir))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "name",
    ["line_tally", "ngram_counts", "concordance", "phrase_search", "word_associations"],
)
def test_huge_line_takes_linear_time(spark, tmp_path, name):
    # Copying this line once for each of its tokens would move over a terabyte.
    line = " ".join(f"m{n % 50_000}" for n in range(300_000))
    data_dir = made_up.write_tables(
        tmp_path,
        text_lines=[(1, 0, line)],
        documents=[(1, line, None)],
        word_lists=[("watch", "m7")],
        saved_searches=[(1, "m7 m8")],
    )
    start_time = time.monotonic()
    assert len(QUERIES[name](spark, data_dir).toArrow()) > 0
    assert time.monotonic() - start_time < 60


def test_million_character_token_takes_linear_time(spark, tmp_path):
    word = "m" + "abcdéfg" * 143_000
    line = f"{word} {word[:500_000]}{word[500_001:]} {word}xy"
    data_dir = made_up.write_tables(tmp_path, text_lines=[(1, 0, line)])
    start_time = time.monotonic()
    families = (
        QUERIES["spelling_families"](spark, data_dir).select("n_members").collect()
    )
    assert sorted(row.n_members for row in families) == [1, 2, 2]
    assert time.monotonic() - start_time < 60
