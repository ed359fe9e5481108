"""Tests that streaming results are independent of arrival order, micro-batch size and restarts.

All chat text is synthetic.
"""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from random import Random
from time import monotonic, sleep

import pytest

from chatsieve.plans.chat.cleaning import load_chat_lines
from chatsieve.sources.versioned import VersionedTable
from chatsieve.streaming.bursts import stream_account_bursts
from chatsieve.streaming.cleaning import stream_clean_messages
from chatsieve.streaming.keywords import (
    stream_keyword_hits_hourly,
    stream_keyword_importance,
)
from chatsieve.streaming.matching import stream_lexical_top3, stream_vector_match
from chatsieve.streaming.strikes import stream_account_strikes
from tests.samples import SHOW_AND_COUPON
from tests.support import (
    assert_matches_sql,
    at,
    day,
    make_source,
    paths_for,
    read_rows,
    collect_sorted_rows,
    stopping,
    write_rows,
)

HOUR = 3_600


class Feed:
    """Test harness that writes files to one input directory and runs a streaming job on it."""

    def __init__(
        self, spark, job, tables: str, base_dir: Path, input_name: str = "messages"
    ):
        self._spark = spark
        self._job = job
        self._name = input_name
        self._inbox = base_dir / "inbox"
        self.source = paths_for(job, tables, **{input_name: str(self._inbox)})
        self.output = base_dir / "out"

    def deliver(self, rows: list[tuple]) -> "Feed":
        write_rows(
            self._inbox / f"{len(list(self._inbox.glob('*')))}.parquet",
            self._name,
            rows,
        )
        return self

    def run(self, **options):
        return self._job(
            self._spark, self.source, str(self.output), files_per_batch=1, **options
        )

    def wait_for_batch(self, batch_id: int) -> None:
        deadline = monotonic() + 120
        while not (self.output / "checkpoint" / "commits" / str(batch_id)).exists():
            assert monotonic() < deadline
            sleep(0.1)


def split_rows_randomly(rows: list[tuple], n_files: int) -> list[list[tuple]]:
    shuffled = Random(0).sample(rows, len(rows))
    return [shuffled[i::n_files] for i in range(n_files)]


def sent(msgid: str, seconds: int, words: str = "show") -> tuple:
    return ("u", msgid, words, at(seconds), day(9))


@pytest.fixture
def lists(tmp_path) -> str:
    return make_source(tmp_path / "lists", **SHOW_AND_COUPON)


@pytest.mark.parametrize(
    ("job", "published_path"),
    [
        (stream_account_bursts, "versions"),
        (stream_account_strikes, "alerts/versions"),
        (stream_account_strikes, "strikes/versions"),
        (stream_keyword_hits_hourly, "versions"),
        (stream_keyword_importance, "versions"),
        (stream_lexical_top3, "batch="),
        (stream_vector_match, "close/batch="),
    ],
)
def test_exactly_once_output_with_failures_before_and_after_publish(
    spark, awkward, tmp_path, job, published_path
):
    feed = Feed(spark, job, awkward, tmp_path)
    for rows in split_rows_randomly(read_rows(awkward, "messages"), 3):
        feed.deliver(rows)
    with stopping(published_path, after=True):
        feed.run()
    with stopping(published_path):
        feed.run()
    assert_matches_sql(feed.run(), job, awkward)


def test_each_line_is_cleaned_or_quarantined_once(spark, awkward, tmp_path):
    lines = read_rows(awkward, "chat_lines")
    feed = Feed(spark, stream_clean_messages, awkward, tmp_path, "chat_lines")
    for rows in split_rows_randomly(lines, 2):
        feed.deliver(rows).run()
    assert_matches_sql(feed.run(), stream_clean_messages, awkward)

    quarantine_df = spark.read.parquet(f"{feed.output}/lines").where(
        "outcome = 'quarantine'"
    )
    expected = [("", 0), ("\t\t", 0), ("a\tb", 2), ("a\tb\t", 2), ("a\tb\tc\td", 4)]
    assert collect_sorted_rows(quarantine_df.select("line", "n_fields")) == expected


def test_streaming_and_batch_loads_assign_same_line_ids(spark, tmp_path):
    source = {"chat_lines": str(tmp_path / "inbox")}
    output = str(tmp_path / "out")
    for day_number in (4, 5):
        (partition_dir := tmp_path / "inbox" / f"log_day={day(day_number)}").mkdir(
            parents=True
        )
        (partition_dir / "lines.txt").write_text("u\tm\t1!\nbroken\nu\tm\t1!\n")
        streamed_df = stream_clean_messages(spark, source, output)
    assert streamed_df.columns == ["line_id", "log_day", "uin", "msgid", "cleaned"]
    batch_df = (
        load_chat_lines(spark, source)
        .where("accepted")
        .selectExpr(*streamed_df.columns[:-1], "'1'")
    )
    assert (
        collect_sorted_rows(streamed_df) == collect_sorted_rows(batch_df)
        and streamed_df.select("line_id").distinct().count() == 4
    )


def test_vector_stream_keeps_state_only_for_alerts_and_persists_word_vectors(
    spark, tmp_path
):
    vectors = [("east", [1.0, 0.0]), ("north", [0.0, 1.0])]
    tables = make_source(
        tmp_path / "tables", pretrained_vectors=vectors, exemplars=[("A", "east")]
    )
    feed = Feed(spark, stream_vector_match, tables, tmp_path)
    feed.deliver(
        [
            sent("close", 0, "east"),
            *(sent(str(i), 0, "east north north") for i in range(300)),
        ]
    )
    with stopping("alerts/batch=", after=True):
        feed.run(dimension=2)

    feed.source = paths_for(
        stream_vector_match,
        make_source(tmp_path / "emptied"),
        messages=feed.source["messages"],
    )
    alerts_df = feed.deliver(
        [sent("close", 9, "east"), sent("later", 9, "east east")]
    ).run(dimension=2)
    assert collect_sorted_rows(alerts_df.select("msgid", "sim")) == [
        ("close", 1.0),
        ("later", 1.0),
    ]
    assert (
        spark.read.format("statestore").load(f"{feed.output}/checkpoint").count() == 2
    )
    assert not (feed.output / "scoring" / "checkpoint" / "state").exists()


def test_single_strike_updates_only_its_account_bucket(spark, lists, tmp_path):
    feed = Feed(spark, stream_account_strikes, lists, tmp_path)
    feed.deliver(
        [(str(uin), *sent(msgid, 0)[1:]) for uin in range(40) for msgid in "abc"]
    ).run()
    table_names = ("strikes", "openings", "alerts")
    files_before = [
        set(VersionedTable(spark, f"{feed.output}/{name}").read().inputFiles())
        for name in table_names
    ]

    alerts_df = feed.deliver([("7", *sent("d", 1)[1:])]).run()
    assert collect_sorted_rows(alerts_df.groupBy("n_strikes").count()) == [
        (3, 39),
        (4, 1),
    ]
    for name, old_files in zip(table_names, files_before, strict=True):
        table = VersionedTable(spark, f"{feed.output}/{name}")
        assert [
            set(table.read([partition]).inputFiles()) <= old_files
            for partition in table.parts
        ].count(False) == 1
        assert len(table.parts) == 8


def test_running_stream_updates_hourly_window_on_late_data(spark, lists, tmp_path):
    feed = Feed(spark, stream_keyword_hits_hourly, lists, tmp_path).deliver(
        [sent("a", 0), sent("b", 99 * HOUR)]
    )
    with ThreadPoolExecutor() as pool:
        future = pool.submit(feed.run, every_seconds=1)
        try:
            feed.wait_for_batch(0)
            feed.deliver([sent("a", 0), sent("late", HOUR - 1)]).wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_rows(future.result()) == [
        (at(0), "SHOW", 2, 1),
        (at(99 * HOUR), "SHOW", 1, 1),
    ]


def test_late_row_merges_two_bursts_across_midnight(spark, lists, tmp_path):
    midnight = 24 * HOUR
    feed = Feed(spark, stream_account_bursts, lists, tmp_path)
    feed.deliver(
        [
            sent(str(offset), midnight + offset)
            for offset in (-602, -601, -600, 600, 601, 1202)
        ]
    )
    assert collect_sorted_rows(feed.run()) == [
        ("u", at(midnight - 602), at(midnight - 600), 3, 1)
    ]

    feed.deliver(
        [
            sent("bridge", midnight),
            sent("bridge", midnight, "free cam"),
            sent("600", midnight + 600),
        ]
    )
    assert collect_sorted_rows(feed.run()) == [
        ("u", at(midnight - 602), at(midnight + 601), 6, 3)
    ]


def test_late_rows_can_retract_and_reissue_alert(spark, lists, tmp_path):
    feed = Feed(spark, stream_account_strikes, lists, tmp_path)
    feed.deliver([sent("a", HOUR), sent("b", 2 * HOUR), sent("c", 25 * HOUR)])
    assert collect_sorted_rows(feed.run()) == [("u", at(25 * HOUR), "c", 3)]
    assert collect_sorted_rows(feed.deliver([sent("a", HOUR - 1)]).run()) == []
    assert collect_sorted_rows(feed.deliver([sent("d", 0)]).run()) == [
        ("u", at(2 * HOUR), "b", 4)
    ]


def test_backdated_strike_moves_partition_without_rewriting_other_days(
    spark, lists, tmp_path
):
    feed = Feed(spark, stream_account_strikes, lists, tmp_path)
    feed.deliver(
        [
            sent(msgid, hours * HOUR)
            for msgid, hours in zip("abcde", (50, 100, 101, 102, 103), strict=True)
        ]
    )
    assert collect_sorted_rows(feed.run()) == [("u", at(102 * HOUR), "d", 5)]
    before = VersionedTable(spark, f"{feed.output}/strikes")

    assert collect_sorted_rows(feed.deliver([sent("b", 0)]).run()) == [
        ("u", at(103 * HOUR), "e", 5)
    ]
    after = VersionedTable(spark, f"{feed.output}/strikes")
    assert (
        after.read(before.parts[:1]).inputFiles()
        == before.read(before.parts[:1]).inputFiles()
    )


def test_text_file_stream_is_scored_with_historical_weights(spark, lists, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "first.tsv").write_text(
        "u\tm\tfree coupon today\ntwo\tfields\n"
    )
    source = paths_for(stream_lexical_top3, lists, messages=str(tmp_path / "inbox"))
    (row,) = stream_lexical_top3(
        spark, source, history=f"{lists}/messages.parquet"
    ).collect()
    assert (row.label_1, row.sim_1) == ("SPAM", pytest.approx(0.268195, abs=1e-6))


def test_restart_scores_with_reference_data_persisted_by_first_run(
    spark, lists, tmp_path
):
    feed = Feed(spark, stream_lexical_top3, lists, tmp_path)
    feed.deliver(SHOW_AND_COUPON["messages"]).run()

    feed.source = paths_for(
        stream_lexical_top3,
        make_source(tmp_path / "emptied"),
        messages=feed.source["messages"],
    )
    feed.deliver(
        [("u1", "m2", "free coupon today"), ("later", "m", "free coupon today")]
    )
    later_row, first_row = collect_sorted_rows(
        feed.run().where("words = 'free coupon today'")
    )
    assert (first_row[0], later_row[0]) == ("u1", "later")
    assert later_row[2:] == first_row[2:]
