"""Tests for reading inputs and writing outputs. All rows, including malformed ones, are synthetic."""

import gzip
from unittest.mock import Mock

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from chatsieve.plans.moderation.decisions import flag_messages
from chatsieve.session import settings
from chatsieve.sources.inputs import Inputs
from chatsieve.sources.outputs import read_or_materialize, write_tsv
from chatsieve.sources.versioned import VersionedTable
from chatsieve.sources.workspace import CHECKPOINT_DIR_SETTING, shared_folder
from tests.samples import SHOW_AND_COUPON
from tests.support import (
    assert_same_rows,
    day,
    read_output_lines,
    make_source,
    collect_sorted_rows,
    write_rows,
)


def test_text_input_supports_gzip_mixed_line_endings_and_day_partitions(
    spark, tmp_path
):
    (tmp_path / "log_day=2024-03-04").mkdir()
    with gzip.open(tmp_path / "log_day=2024-03-04" / "part.txt.gz", "wb") as file:
        file.write('007\t\t"词 null\r\ntwo\tfields\r\nu\tm\tx\t\t\nu\tm\tx\ty'.encode())
    messages_df = Inputs(spark, {"messages": str(tmp_path)}).messages
    assert collect_sorted_rows(messages_df) == [
        ("007", "", '"词 null', day(4)),
        ("u", "m", "x", day(4)),
    ]


def test_input_accepts_any_parquet_directory_name_or_dataframe(spark, tmp_path):
    write_rows(tmp_path / "words" / "000000_0", "lexicon", ["kept", "", None, "a\tb"])
    inputs = Inputs(
        spark,
        {
            "lexicon": tmp_path / "words",
            "online_types": spark.sql("VALUES ('A'), ('') AS t (label)"),
        },
    )
    assert collect_sorted_rows(inputs.lexicon) == [("kept",)]
    assert collect_sorted_rows(inputs.online_types) == [("A",)]


def test_input_accepts_multiple_paths_and_globs_in_mixed_formats(spark, tmp_path):
    for name in "abc":
        (tmp_path / f"{name}.txt").write_text(f"u\t{name}\tword\n")
    write_rows(tmp_path / "d.parquet", "messages", [("u", "d", "word", None, day(4))])
    messages_df = Inputs(
        spark, {"messages": f"{tmp_path}/{{a,b}}.txt,{tmp_path}/d.parquet"}
    ).messages
    assert collect_sorted_rows(messages_df.select("msgid", "log_day")) == [
        ("a", None),
        ("b", None),
        ("d", day(4)),
    ]


def test_line_ids_are_unique_and_increasing_across_file_splits(spark, tmp_path):
    lines = [str(i) * (i % 3 == 0) for i in range(30_000)]
    (tmp_path / "lines.txt").write_text("\n".join(lines) + "\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "30000"}):
        lines_df = Inputs(spark, {"chat_lines": str(tmp_path)}).raw("chat_lines")
        lines_by_id = dict(collect_sorted_rows(lines_df))
        assert list(lines_by_id.values()) == lines
        assert collect_sorted_rows(lines_df.where("line = '29997'")) == [
            (list(lines_by_id)[29997], "29997")
        ]


def test_row_validation_ignores_extra_columns(spark):
    df = spark.sql(
        "VALUES ('kept', 'A', NULL), ('', 'A', 'dropped') AS t (words, label, note)"
    )
    assert collect_sorted_rows(Inputs(spark, {"exemplars": df}).exemplars) == [
        ("A", "kept")
    ]


def test_format_detection_fails_on_empty_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="tells its format"):
        Inputs(spark, {"messages": str(tmp_path)}).stream("messages", 1)


def test_tsv_output_round_trips_and_stores_multiline_rows_separately(spark, tmp_path):
    df = spark.sql(
        r"""VALUES (' "a\\', 0.1D + 0.2D, ''), ('b\nc', 1e-300D, 'null') AS t (name, score, note)"""
    )
    assert_same_rows(write_tsv(df, str(tmp_path / "out")), df, tolerance=0)
    assert read_output_lines(tmp_path / "out") == [' "a\\\t0.30000000000000004\t']


def test_flags_are_partitioned_by_label(spark, tmp_path):
    flag_messages(
        spark,
        make_source(tmp_path, **SHOW_AND_COUPON),
        str(tmp_path / "out"),
        threshold=0.25,
    )
    assert sorted(path.name for path in (tmp_path / "out").glob("label=*")) == [
        "label=SHOW",
        "label=SPAM",
    ]


def test_partially_written_step_is_not_treated_as_complete(spark, tmp_path):
    step_dir = str(tmp_path / "step")
    with pytest.raises(SparkRuntimeException, match="half-way"):
        read_or_materialize(
            spark,
            step_dir,
            lambda: spark.range(9).selectExpr(
                "if(id < 8, id, raise_error('half-way')) AS id"
            ),
        )
    assert collect_sorted_rows(
        read_or_materialize(spark, step_dir, lambda: spark.range(1))
    ) == [(0,)]
    assert collect_sorted_rows(
        read_or_materialize(spark, step_dir, lambda: pytest.fail("computed twice"))
    ) == [(0,)]


def test_versioned_table_changes_are_visible_only_after_publish(spark, tmp_path):
    def read_published_ids() -> list[int]:
        return [
            row_id
            for (row_id,) in collect_sorted_rows(
                VersionedTable(spark, str(tmp_path)).read()
            )
        ]

    table = VersionedTable(spark, str(tmp_path), "id BIGINT")
    first_write = table.write(spark.range(3), col("id") % 3)
    with pytest.raises(FileNotFoundError):
        read_published_ids()
    table.publish(first_write, step=1)
    second_write = table.write(spark.range(3, 4), col("id") % 3, replacing=["1"])
    assert read_published_ids() == [0, 1, 2]
    table.publish(second_write, step=2)
    assert read_published_ids() == [2, 3]
    assert VersionedTable(spark, str(tmp_path)).progress == {"step": 2}


def test_conflicting_publish_fails_and_its_data_is_superseded(spark, tmp_path):
    first_writer, second_writer = (
        VersionedTable(spark, str(tmp_path), "id BIGINT") for _ in range(2)
    )
    first_writer.publish(first_writer.write(spark.range(1)))
    with pytest.raises(FileExistsError):
        second_writer.publish(second_writer.write(spark.range(5)))
    assert collect_sorted_rows(VersionedTable(spark, str(tmp_path)).read()) == [(0,)]
    assert [
        spark.read.parquet(directory).count() for directory in first_writer.superseded()
    ] == [5]


def mock_cluster_session(conf: dict[str, str]) -> Mock:
    return Mock(
        conf=conf, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )


def test_cluster_uses_configured_checkpoint_directory():
    session = mock_cluster_session({CHECKPOINT_DIR_SETTING: "hdfs:///shared/"})
    assert shared_folder(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_cluster_does_not_fall_back_to_local_directory():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        shared_folder(mock_cluster_session({}))
