"""Check reports against plain Python references on data with ties, nulls and duplicates."""

from collections import defaultdict
from itertools import pairwise

import pytest

from lexitally.catalog import QUERIES
from lexitally.plans.corpus import read_corpus_lines, count_words_per_file
from lexitally.plans.search.index import read_index, write_index
from tests.support import by_hand, made_up, plain
from tests.support.compare import assert_rows_equal, to_sorted_rows


@pytest.mark.parametrize("name", by_hand.EXPECTED)
def test_matches_reference_on_edge_cases(spark, odd_dir, name):
    expected = list(by_hand.EXPECTED[name](by_hand.InputTables(odd_dir)))
    assert expected
    assert_rows_equal(QUERIES[name](spark, odd_dir), expected)


def test_index_is_partitioned_by_letter_with_postings_in_blocks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("lexitally.plans.search.index._MAX_FILES_IN_ONE_TASK", 200)
    lines = [
        (file_id, 0, "map map quiz" if file_id % 2 else "map") for file_id in range(257)
    ]
    data_dir = made_up.write_tables(tmp_path, text_lines=lines)
    index_dir = tmp_path / "index"
    write_index(
        count_words_per_file(read_corpus_lines(spark, data_dir)), str(index_dir)
    )
    assert_rows_equal(
        read_index(spark, str(index_dir)),
        by_hand.inverted_index(by_hand.InputTables(data_dir)),
    )
    words_by_partition = {
        folder.name: to_sorted_rows(spark.read.parquet(str(folder)).select("word"))
        for folder in index_dir.glob("bucket=*")
    }
    assert words_by_partition == {"bucket=0": [("map",)] * 3, "bucket=4": [("quiz",)]}


def test_partition_by_initial_produces_ordered_ranges(spark, odd_dir, as_if_large):
    partitions = defaultdict(list)
    for partition, *row in to_sorted_rows(
        QUERIES["partition_by_initial"](spark, odd_dir)
    ):
        partitions[partition].append(tuple(row))
    counts = by_hand.InputTables(odd_dir).counts
    expected = sorted((plain.bucket(word), word, cnt) for word, cnt in counts.items())
    assert sum(partitions.values(), []) == expected
    assert len(partitions) == 4 and all(
        a[-1] < b[0] for a, b in pairwise(partitions.values())
    )
