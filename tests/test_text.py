"""Tests for tokenization, words, initials and letter sets. Edge-case strings are synthetic."""

import pytest
from pyspark.sql import functions as F

import lexitally
from lexitally.functions import text, times
from lexitally.letters import bucket_table, get_letter_set_error
from tests.support.compare import assert_rows_equal, create_df
from tests.support.made_up import timestamp_at

EDGE_CASES = {
    "ma\tmb\fmc  md\r\nme": {"ma": 1, "mb": 1, "mc": 1, "md": 1, "me": 1},
    "ma\x0bmb mc\xa0md me\u2028mf": {"ma\x0bmb": 1, "mc\xa0md": 1, "me\u2028mf": 1},
    "me me, me. .me (me": {"me": 1, "me,": 1, "me.": 1},
    "ñu öl ｍa mé 😀m": {"mé": 1},
    "la ma qa ra": {"ma": 1, "qa": 1},
    "Map map MAP map": {"MAP": 1, "Map": 1, "map": 2},
    "mm m mmm m mm m": {"m": 3, "mm": 2, "mmm": 1},
    "m😀 m😀 m😁": {"m😀": 2, "m😁": 1},
    "": {},
    " \t ": {},
    None: {},
}


def step_by_step(rows):
    filtered_df = lexitally.filter_by_initial(lexitally.tokenize(rows, "text"))
    return lexitally.count_words(filtered_df, ["id"])


def by_shard(rows):
    return lexitally.tally_per_shard(rows, "text", ["id"])


def by_line(rows):
    return lexitally.tally_per_line(rows, "text", ["id"]).drop("line_no")


@pytest.mark.parametrize("count", [step_by_step, by_shard, by_line])
def test_word_count_edge_cases(spark, count):
    df = create_df(spark, "id int, text string", *enumerate(EDGE_CASES))
    expected = [
        (n, *row) for n, case in enumerate(EDGE_CASES.values()) for row in case.items()
    ]
    assert_rows_equal(count(df), expected)


def test_initial_returns_single_lowercase_character(spark):
    initials = {
        "Map": "m",
        "İl": "i",
        "\u212am": "k",
        "Éa": "é",
        "Σ": "σ",
        "😀x": "😀",
        "4": "4",
    }
    df = create_df(spark, "word string", *zip(initials))
    assert_rows_equal(df.select("word", lexitally.initial("word")), initials.items())


def test_letter_set_supports_special_and_unicode_characters(spark):
    df = create_df(
        spark, "text string", ("İl Ida kilo \u212am ]x -x a- ^x \\x 😀x x😀 𐐀x map",)
    )
    assert_rows_equal(
        lexitally.letter_counts(df, "text", "^ki-]\\😀𐐨").drop("cnt"),
        [
            *[(0, "^x"), (1, "kilo"), (1, "\u212am"), (2, "İl"), (2, "Ida"), (3, "-x")],
            *[(4, "]x"), (5, "\\x"), (6, "😀x"), (7, "𐐀x")],
        ],
    )


def test_bucket_is_null_for_initials_outside_letter_set(spark):
    buckets = {"Quiz": 4, "zebra": None, "": None, None: None}
    df = create_df(spark, "word string", *zip(buckets))
    assert_rows_equal(lexitally.with_bucket(df), buckets.items())


@pytest.mark.parametrize("letters", [None, "", "mnm", "mN", "m n", "m\t", "ǅ"])
def test_invalid_letter_sets_are_rejected(letters):
    assert get_letter_set_error(letters)
    with pytest.raises(ValueError, match="letter set"):
        bucket_table(letters)


def test_lines_split_only_on_crlf_cr_or_lf(spark):
    df = create_df(spark, "text string", ("a\r\nb\rc\n\nd\fe\u2028f\r\r\n",))
    assert df.select(text.lines("text")).first()[0] == [
        "a",
        "b",
        "c",
        "",
        "d\fe\u2028f",
        "",
        "",
    ]


def test_day_and_hour_truncate_in_utc_including_before_epoch(spark):
    timestamps = [
        timestamp_at(microseconds=-1),
        timestamp_at(),
        timestamp_at(days=-30_000, minutes=-1),
    ]
    df = create_df(spark, "moment timestamp", *zip(timestamps))
    assert_rows_equal(
        df.select(times.utc_day("moment"), times.utc_hour(F.col("moment"))),
        [
            (ts.date(), ts.replace(minute=0, second=0, microsecond=0, tzinfo=None))
            for ts in timestamps
        ],
    )
