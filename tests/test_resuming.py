"""Tests for failure recovery, reruns and out-of-order days in batch jobs that maintain a persisted table.

All chat text is synthetic.
"""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chatsieve.definitions import load_job_sql
from chatsieve.plans.chat.cleaning import load_chat_lines, read_loaded_lines
from chatsieve.plans.chat.screening import screen_raw_chat
from chatsieve.plans.corpus.counts import incremental_word_counts
from chatsieve.plans.exemplars.growth import merge_exemplars, promote_reviewed_exemplars
from chatsieve.plans.lexical.daily import (
    read_current_matches,
    daily_lexical_backfill,
    upsert_match_results,
)
from chatsieve.plans.lexical.matching import lexical_pairs
from chatsieve.plans.lexical.rematch import rematch_new_exemplars
from chatsieve.sources.versioned import VersionedTable
from tests.samples import DAYS, SHOW_AND_COUPON, generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    day,
    make_source,
    paths_for,
    read_rows,
    collect_sorted_rows,
    run_sql,
    stopping,
    write_rows,
)


def make_source_with_messages(directory: Path, *messages: tuple) -> str:
    return make_source(directory, **SHOW_AND_COUPON | {"messages": messages})


def test_backfill_processes_only_unfinished_days_after_failure(
    spark, awkward, tmp_path
):
    with stopping("versions", 2):
        daily_lexical_backfill(spark, awkward, str(tmp_path))
    partial_table = VersionedTable(spark, str(tmp_path))
    assert partial_table.parts == [str(day(DAYS[0]))]

    result_df = daily_lexical_backfill(spark, awkward, str(tmp_path))
    assert set(partial_table.read().inputFiles()) < set(result_df.inputFiles())
    assert_matches_sql(result_df, daily_lexical_backfill, awkward)


def test_reprocessing_day_overwrites_only_its_partition(spark, tmp_path):
    output = str(tmp_path / "out")
    old_source = make_source_with_messages(
        tmp_path / "before",
        ("u", "old", "live", None, day(4)),
        ("u", "old", "cam", None, day(5)),
    )
    new_source = make_source_with_messages(
        tmp_path / "after",
        ("u", "new", "live", None, day(4)),
        ("u", "new", "cam", None, day(5)),
    )
    daily_lexical_backfill(spark, old_source, output)
    result_df = daily_lexical_backfill(
        spark, new_source, output, last_day=day(4), redo=True
    )
    assert_same_rows(
        result_df.where("uin = 'u'").select("log_day", "msgid"),
        [(day(4), "new"), (day(5), "old")],
    )


def test_word_counts_accept_out_of_order_days_and_skip_merged_days(
    spark, awkward, tmp_path
):
    output = str(tmp_path / "out")
    source = {"messages": str(tmp_path / "in")}

    def write_partition(day_number: int) -> Path:
        path = tmp_path / "in" / f"log_day={day(day_number)}" / "rows.parquet"
        write_rows(
            path,
            "messages",
            [
                row
                for row in read_rows(awkward, "messages")
                if row[4] == day(day_number)
            ],
        )
        return path

    first_merged_path = write_partition(DAYS[2])
    incremental_word_counts(spark, source, output)
    # Corrupt the file so that any attempt to reread this day fails.
    first_merged_path.write_text("no longer Parquet")
    write_partition(DAYS[0])
    write_partition(DAYS[1])
    with stopping("versions", after=True):
        incremental_word_counts(spark, source, output)
    with stopping("versions"):
        incremental_word_counts(spark, source, output)
    for _ in range(2):
        assert_matches_sql(
            incremental_word_counts(spark, source, output),
            incremental_word_counts,
            awkward,
        )


def test_failed_upsert_leaves_previous_matches_readable(spark, awkward, tmp_path):
    with stopping("versions", 2):
        upsert_match_results(spark, awkward, str(tmp_path))
    previous_df = VersionedTable(spark, str(tmp_path)).read()
    assert collect_sorted_rows(previous_df.select("log_day").distinct()) == [
        (day(DAYS[0]),)
    ]
    assert_matches_sql(
        upsert_match_results(spark, awkward, str(tmp_path)),
        upsert_match_results,
        awkward,
    )


def test_benign_edit_deletes_match_and_late_duplicate_does_not_restore_it(
    spark, tmp_path
):
    originals = [
        ("u", "edited", "live show", at(0), day(4)),
        ("u", "withdrawn", "live show", at(0), day(4)),
    ]
    edits = [
        ("u", "edited", "free coupon", at(9), day(5)),
        ("u", "withdrawn", "good morning", at(9), day(5)),
    ]
    late_duplicates = [(*row[:4], day(6)) for row in originals]

    def upsert(name: str, messages: list[tuple]) -> list[tuple]:
        merged_df = upsert_match_results(
            spark,
            make_source_with_messages(tmp_path / name, *messages),
            str(tmp_path / "out"),
        )
        return collect_sorted_rows(merged_df.select("msgid", "log_day", "label"))

    assert upsert("first", originals) == [
        ("edited", day(4), "SHOW"),
        ("withdrawn", day(4), "SHOW"),
    ]
    assert upsert("second", originals + edits) == [("edited", day(5), "SPAM")]
    assert upsert("late", late_duplicates) == [("edited", day(5), "SPAM")]


def test_reloading_day_overwrites_its_chat_and_quarantine_rows(spark, tmp_path):
    output = str(tmp_path / "out")
    initial_rows = [
        (1, day(4), "u\tm\told"),
        (2, day(4), "broken"),
        (3, day(5), "u\tm\tkept"),
        (4, day(5), "a\tb\t"),
    ]
    load_chat_lines(
        spark, make_source(tmp_path / "first", chat_lines=initial_rows), output
    )
    load_chat_lines(
        spark,
        make_source(tmp_path / "again", chat_lines=[(9, day(4), "u\tm\tnew")]),
        output,
    )

    chat_df, quarantine_df = (
        read_loaded_lines(VersionedTable(spark, output), name)
        for name in ("chat", "quarantine")
    )
    assert collect_sorted_rows(chat_df.select("line_id", "text")) == [
        (3, "kept"),
        (9, "new"),
    ]
    assert collect_sorted_rows(quarantine_df) == [(4, day(5), "a\tb\t", 2)]


def test_line_ids_are_unique_and_stable_across_loads_and_failures(spark, tmp_path):
    def load_day(day_number: int) -> list[tuple]:
        partition_dir = tmp_path / f"export{day_number}" / f"log_day={day(day_number)}"
        partition_dir.mkdir(parents=True, exist_ok=True)
        (partition_dir / "lines.txt").write_text("u\tm\tsame\nu\tm\tsame\n\nbroken\n")
        return collect_sorted_rows(
            load_chat_lines(
                spark, {"chat_lines": str(partition_dir.parent)}, str(tmp_path / "out")
            )
        )

    first_day_rows = load_day(4)
    with stopping("versions"):
        load_day(5)
    assert (
        collect_sorted_rows(
            VersionedTable(spark, str(tmp_path / "out")).read().drop("line")
        )
        == first_day_rows
    )
    all_rows = load_day(5)
    assert (
        len({row[0] for row in all_rows}) == len(all_rows) == 8
        and sum(row[3] for row in all_rows) == 4
    )
    assert load_day(4) == all_rows


def test_single_row_upsert_does_not_read_or_rewrite_history(spark, tmp_path):
    output = tmp_path / "out"
    history = [("u", str(i), "live show", at(0), day(4)) for i in range(20)]
    upsert_match_results(
        spark, make_source_with_messages(tmp_path / "history", *history), str(output)
    )
    history_files = {path: path.read_bytes() for path in output.rglob("*.parquet")}
    for path in history_files:
        # Corrupt the file so that any attempt to read the history fails.
        path.write_text("no longer Parquet")

    edit_source = make_source_with_messages(
        tmp_path / "edit", ("u", "7", "free coupon", at(9), day(5))
    )
    upsert_match_results(spark, edit_source, str(output))
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in output.rglob("*.parquet")
            if path not in history_files
        )
        == 1
    )
    for path, content in history_files.items():
        path.write_bytes(content)
    current_df = read_current_matches(VersionedTable(spark, str(output)))
    assert collect_sorted_rows(current_df.groupBy("label").count()) == [
        ("SHOW", 19),
        ("SPAM", 1),
    ]


def test_screening_resumes_after_last_completed_stage(spark, awkward, tmp_path):
    with stopping("segmented"):
        screen_raw_chat(spark, awkward, str(tmp_path))
    assert sorted(path.name for path in tmp_path.glob("[a-z]*")) == [
        "cleaned",
        "quarantine",
    ]

    source_without_export = paths_for(
        screen_raw_chat, awkward, chat_lines=str(tmp_path / "gone")
    )
    assert_matches_sql(
        screen_raw_chat(spark, source_without_export, str(tmp_path)),
        screen_raw_chat,
        awkward,
    )
    n_valid, n_rejected = (
        spark.read.parquet(f"{tmp_path}/{stage}").count()
        for stage in ("cleaned", "quarantine")
    )
    assert n_valid + n_rejected == len(read_rows(awkward, "chat_lines"))


def check_rematch(spark, source: str, output: Path) -> None:
    columns = "uin, msgid, words, label, exemplar_words, n_shared, sim"
    expected_matches = run_sql(
        f"SELECT {columns} FROM ({load_job_sql(lexical_pairs)}) WHERE match_rank = 1",
        source,
    )
    assert_matches_sql(
        rematch_new_exemplars(spark, source, str(output)), rematch_new_exemplars, source
    )
    assert_same_rows(
        VersionedTable(spark, str(output)).read().select(columns.split(", ")),
        expected_matches,
    )


def test_rematch_stores_best_overall_match_and_is_idempotent(spark, awkward, tmp_path):
    for _ in range(2):
        check_rematch(spark, awkward, tmp_path)


@pytest.mark.parametrize(
    ("batches_behind", "messages_behind"), [(1, 0), (2, 0), (0, 100)]
)
def test_rematch_processes_exemplars_and_messages_added_since_last_run(
    spark, tmp_path, batches_behind, messages_behind
):
    tables = generate_edge_case_tables()
    tables["exemplars"] = [
        (*row[:2], day(1 + i % 3)) for i, row in enumerate(tables["exemplars"])
    ]
    earlier_tables = {
        "exemplars": [
            row for row in tables["exemplars"] if row[2] <= day(3 - batches_behind)
        ],
        "messages": tables["messages"][messages_behind:],
    }
    rematch_new_exemplars(
        spark,
        make_source(tmp_path / "earlier", **tables | earlier_tables),
        str(tmp_path / "out"),
    )
    check_rematch(spark, make_source(tmp_path / "now", **tables), tmp_path / "out")


def test_merging_promoted_exemplars_is_idempotent(spark, awkward):
    merged_df = promote_reviewed_exemplars(spark, awkward)
    promoted_df = merged_df.where("origin <> 'existing'")
    assert {row.origin for row in promoted_df.collect()} == {"missed", "false_alarm"}
    assert_same_rows(merge_exemplars(merged_df, promoted_df), merged_df)
