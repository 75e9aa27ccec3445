"""Tests for streaming jobs with out-of-order data, duplicate delivery and failures."""

import bz2
from functools import partial
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lexitally.catalog import QUERIES, get_equivalent_sql
from lexitally.cli import main
from lexitally.plans.corpus import corpus_word_counts, word_list
from lexitally.sources.filesystem import Location
from lexitally.sources.listing import stream_files
from lexitally.sources.store import Store
from lexitally.streaming import counts, leaderboard, sessions, sightings
from lexitally.streaming.feed import read_feed
from lexitally.streaming.runner import run_available_now, create_stream_session
from lexitally.tasks.rows import drop_nearby_copies
from tests.support import made_up, plain
from tests.support.compare import assert_rows_equal, assert_tables_equal, run_sql
from tests.support.made_up import timestamp_at

FEED_QUERIES = [
    name for name in QUERIES if "stream" in name and name != "stream_folder_counts"
]


class StreamHarness:
    """Feeds a streaming job one batch at a time, restarting the job for each batch."""

    def __init__(self, spark, base_dir):
        self.session = create_stream_session(spark)
        self.session.conf.set("spark.sql.shuffle.partitions", 2)
        self.store = Store(spark, str(base_dir / "store"))
        self.inbox = base_dir / "inbox"
        self.inbox.mkdir()

    def deliver(self, job, *messages):
        if messages:
            path = self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet"
            pq.write_table(made_up.make_arrow_table("line_feed", messages), path)
        run_available_now(job(read_feed(self.session, str(self.inbox)), self.store))


@pytest.fixture
def queue(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def make_message(message_id, line, **offset):
    return message_id, 1, None, timestamp_at(**offset), timestamp_at(**offset), line


@pytest.fixture
def jobs(spark, odd_dir):
    known_df = corpus_word_counts(spark, odd_dir)
    watchlist_df = word_list(spark, odd_dir, "watch")
    return {
        "stream_running_counts": (counts.keep_source_counts, counts.SOURCE_COUNTS),
        "stream_hourly_counts": (counts.keep_hourly_counts, counts.HOURLY_COUNTS),
        "stream_sliding_top_words": (
            leaderboard.keep_leaderboard,
            leaderboard.LEADERBOARD,
        ),
        "stream_new_words": (
            partial(sightings.keep_new_words, known=known_df),
            sightings.NEW_WORDS,
        ),
        "stream_watch_alerts": (
            partial(sightings.keep_alerts, watched=watchlist_df),
            sightings.ALERTS,
        ),
        "stream_writer_sessions": (sessions.keep_sessions, sessions.SESSIONS),
    }


@pytest.mark.parametrize("name", FEED_QUERIES)
def test_results_match_sql_with_out_of_order_and_duplicate_messages(
    queue, jobs, odd_dir, name
):
    job, table = jobs[name]
    messages = plain.read_rows(odd_dir, "line_feed")
    Random(name).shuffle(messages)
    queue.deliver(job, *messages[:160])
    queue.deliver(job, *messages[120:])
    assert_tables_equal(
        queue.store.read(table), run_sql(get_equivalent_sql(QUERIES[name]), odd_dir)
    )


@pytest.mark.parametrize("committed", [False, True])
def test_counts_exactly_once_when_crashing_before_or_after_commit(
    queue, monkeypatch, committed
):
    original_touch = Location.touch

    def failing_touch(marker):
        if committed:
            original_touch(marker)
        raise OSError("lost")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patch.setattr(Location, "touch", failing_touch)
        queue.deliver(counts.keep_source_counts, make_message(1, "map note"))
    queue.deliver(
        counts.keep_source_counts, make_message(1, "map note"), make_message(2, "map")
    )
    counts_df = queue.store.read(counts.SOURCE_COUNTS)
    assert_rows_equal(counts_df.select("word", "cnt"), [("map", 2), ("note", 1)])


def test_duplicates_are_dropped_after_dedup_state_expires(queue):
    job = partial(counts.keep_source_counts, max_disorder="1 hour")
    old = make_message(1, "map")
    recent = make_message(2, "map", days=3)
    queue.deliver(job, old, recent)
    queue.deliver(job, old, recent, make_message(3, "map", days=3, minutes=-59))
    assert_rows_equal(
        queue.store.read(counts.SOURCE_COUNTS).select("word", "cnt"), [("map", 3)]
    )


def test_messages_are_deduplicated_before_shuffle():
    messages = [make_message(1, "map"), make_message(2, "note")] * 500 + [
        make_message(3, None)
    ]
    batches = made_up.make_arrow_table("line_feed", messages).to_batches()
    [deduplicated] = drop_nearby_copies("message_id", batches)
    assert deduplicated["line"].to_pylist() == ["map", "note", None]


def test_late_and_null_timestamp_messages_are_quarantined_once(queue):
    late = (1, 1, None, timestamp_at(), timestamp_at(hours=1, microseconds=1), "map")
    on_time = (2, 1, None, timestamp_at(), timestamp_at(hours=1), "note")
    null_timestamp = (3, 1, None, None, timestamp_at(), "pear")
    queue.deliver(counts.keep_hourly_counts, late, null_timestamp)
    queue.deliver(counts.keep_hourly_counts, late, on_time)
    rejected_df = queue.store.read(counts.REJECTED_MESSAGES).select(
        "message_id", "reason"
    )
    assert_rows_equal(rejected_df, [(1, "late"), (3, "untimed")])
    assert_rows_equal(
        queue.store.read(counts.HOURLY_COUNTS).select("word", "cnt"), [("note", 1)]
    )


def test_late_messages_merge_sessions_and_move_session_start(queue):
    job = sessions.keep_sessions
    metric_cols = ["n_lines", "n_tokens", "cnt", "n_words"]
    queue.deliver(
        job,
        make_message(1, "map the", minutes=10),
        make_message(2, "map note", minutes=70),
    )
    assert_rows_equal(
        queue.store.read(sessions.SESSIONS).select(metric_cols),
        [(1, 2, 1, 1), (1, 2, 2, 2)],
    )
    queue.deliver(
        job, make_message(3, None, minutes=40), make_message(4, "note", minutes=-20)
    )
    assert_rows_equal(
        queue.store.read(sessions.SESSIONS).select(metric_cols), [(4, 5, 4, 2)]
    )


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("stream_writer_sessions", ["sessions", "slot_words"]),
        ("stream_sliding_top_words", ["leaderboard", "hour_counts"]),
        ("stream_hourly_counts", ["hourly_counts"]),
    ],
)
def test_old_message_reads_only_affected_day_partition(
    queue, jobs, folders_read, name, tables
):
    job, table = jobs[name]
    queue.deliver(
        job, *(make_message(day, "map", days=day, hours=12) for day in range(6))
    )
    folders_read.clear()
    queue.deliver(job, make_message(9, "map", days=1, hours=12, minutes=5))
    assert [len(folders_read[table_name]) for table_name in tables] == [1] * len(tables)
    assert_rows_equal(queue.store.read(table).select("cnt").distinct(), [(1,), (2,)])


def test_new_message_extends_session_started_days_earlier(queue):
    job = partial(sessions.keep_sessions, gap_minutes=600)
    queue.deliver(job, *(make_message(n, f"m{n}", hours=10 * n) for n in range(8)))
    queue.deliver(job, make_message(8, "m0 note", hours=80))
    assert_rows_equal(
        queue.store.read(sessions.SESSIONS).select("n_lines", "n_words"), [(9, 9)]
    )


def test_file_backlog_is_read_in_bounded_batches(queue):
    def run_stream(recursive):
        files_df = stream_files(
            queue.session, str(queue.inbox), recursive, batch_files=2
        )
        run_available_now(counts.keep_folder_counts(files_df, queue.store))

    for name in ("a.txt", "b.txt", "day=1/c.txt", "_day=2/skipped.txt", "e.txt"):
        (queue.inbox / name).parent.mkdir(exist_ok=True)
        (queue.inbox / name).write_text("map")
    with pytest.raises(StreamingQueryException, match="subfolder"):
        run_stream(recursive=False)
    run_stream(recursive=True)
    assert queue.store.last_commit() == 2
    assert_rows_equal(queue.store.read(counts.FOLDER_COUNTS), [("map", 4)])


def test_watch_command_resumes_and_fails_on_corrupt_archive(configure, tmp_path):
    configure({"spark.sql.shuffle.partitions": 2})
    input_dir = tmp_path / "input"
    input_dir.mkdir()

    def write_and_watch(name, content):
        (input_dir / name).write_bytes(content)
        options = ["--letters", "m", "--publish", str(tmp_path / name)]
        return main(["watch", str(input_dir), str(tmp_path / "store"), *options])

    assert write_and_watch("a.txt", b"map mop") == 0
    assert write_and_watch("b.txt.bz2", bz2.compress(b"map")) == 0
    assert plain.read_visible_files(tmp_path / "b.txt.bz2") == {
        "part-r-00000": "map\t2\nmop\t1\n"
    }
    # Simulate a truncated archive.
    assert write_and_watch("c.txt.bz2", bz2.compress(b"map")[:-4]) == 1
    assert not (tmp_path / "c.txt.bz2").exists()
