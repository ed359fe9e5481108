"""End-to-end CLI tests with file inputs and outputs. All chat text is synthetic."""

import re
import subprocess
import sys
from pathlib import Path

import pytest

import chatsieve
from chatsieve.cli import main
from chatsieve.jobs import discover_jobs
from chatsieve.sources.versioned import VersionedTable
from tests.samples import SHOW_AND_COUPON
from tests.support import assert_matches_sql, read_output_lines


def write_text_inputs(input_dir: Path, **tables) -> list[str]:
    """Write each table as tab-separated text and return the CLI options pointing to the files."""
    options = []
    for name, rows in tables.items():
        lines = ("\t".join(row) if isinstance(row, tuple) else row for row in rows)
        (input_dir / f"{name}.txt").write_text(
            "".join(f"{line}\n" for line in lines), "utf-8"
        )
        options += [f"--{name.replace('_', '-')}", str(input_dir / f"{name}.txt")]
    return options


def exit_status(*args: str) -> int:
    with pytest.raises(SystemExit) as exc_info:
        main(args)
    return exc_info.value.code


@pytest.mark.usefixtures("spark")
def test_clean_messages_writes_unquoted_lines(tmp_path):
    lines = ['"u\t\t你[微笑]好, x1', "u\tm\tlatin", "two\tfields"]
    main(
        [
            "clean_messages",
            *write_text_inputs(tmp_path, chat_lines=lines),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert read_output_lines(tmp_path / "out") == ['"u\t\t你好, 1', "u\tm\t"]


@pytest.mark.usefixtures("spark")
def test_keyword_importance_writes_four_decimal_places(tmp_path):
    inputs = write_text_inputs(
        tmp_path,
        exemplars=["A\tha new once", "B", "C\tx\ty"],
        messages=["u\tm\tha ha once\t\t"],
    )
    main(["keyword_importance", *inputs, "--output", str(tmp_path / "out")])
    assert read_output_lines(tmp_path / "out") == [
        "A\tha\t1\t2\t-Infinity",
        "A\tnew\t1\t0\t0.3010",
        "A\tonce\t1\t1\t0.0000",
    ]


def test_lexical_top3_reads_five_text_files_and_writes_fourteen_fields(spark, tmp_path):
    inputs = write_text_inputs(tmp_path, **SHOW_AND_COUPON)
    main(
        [
            "lexical_top3",
            *inputs,
            "--partitions",
            "193",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    lines = read_output_lines(tmp_path / "out")
    assert [len(line.split("\t")) for line in lines] == [14] * 8
    assert (
        lines[0]
        == "OFF\t\tcoupon deal today\tcoupon\tSPAM\tSPAM\t0.0\t1\t\t0.0\t0\t\t0.0\t0"
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


@pytest.mark.usefixtures("spark")
def test_vector_top3_reads_segmentation_output(tmp_path):
    chat_lines = [f"u{i}\tm\t今天[红包]天气!" for i in range(5)]
    inputs = write_text_inputs(
        tmp_path, chat_lines=chat_lines, segment_words=["今天"], lexicon=["天气"]
    )
    main(["segment_messages", *inputs, "--output", str(tmp_path / "cut")])
    inputs = [
        "--messages",
        str(tmp_path / "cut"),
        *write_text_inputs(tmp_path, exemplars=["A\t天气 今天"]),
    ]
    main(["vector_top3", *inputs, "--output", str(tmp_path / "out")])

    rows = [line.split("\t") for line in read_output_lines(tmp_path / "out")]
    assert [row[:3] + row[4:] for row in rows] == [
        [f"u{i}", "m", "今天 天气", "A", "0.0", "", "0.0", ""] for i in range(5)
    ]
    assert [float(row[3]) for row in rows] == pytest.approx([1] * 5)


def test_report_is_written_as_parquet(spark, awkward, tmp_path):
    main(
        [
            "message_intake_report",
            "--tables",
            awkward,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")),
        discover_jobs()["message_intake_report"],
        awkward,
    )


def test_job_keyword_arguments_are_exposed_as_cli_options(spark, awkward, tmp_path):
    date_options = ["--first-day", "2024-03-06", "--last-day", "2024-03-07"]
    main(
        [
            "daily_lexical_backfill",
            "--tables",
            awkward,
            *date_options,
            "--redo",
            "--output",
            str(tmp_path),
        ]
    )
    assert VersionedTable(spark, str(tmp_path)).parts == ["2024-03-06"]


@pytest.mark.parametrize(
    "name",
    [
        "clean_messages",
        "keyword_importance",
        "lexical_top3",
        "lexical_match_as_written",
        "vector_top3",
        "pretrained_vector_top3",
        "vector_match_as_written",
        "posting_sizes",
    ],
)
@pytest.mark.usefixtures("spark")
def test_existing_output_directory_is_not_overwritten(awkward, tmp_path, capsys, name):
    (tmp_path / "earlier").write_text("kept")
    assert exit_status(name, "--tables", awkward, "--output", str(tmp_path)) == 1
    assert "already exists" in capsys.readouterr().err
    assert [(path.name, path.read_text()) for path in tmp_path.iterdir()] == [
        ("earlier", "kept")
    ]


@pytest.mark.usefixtures("spark")
def test_missing_input_reports_path_and_writes_no_output(tmp_path, capsys):
    assert (
        exit_status(
            "clean_messages",
            "--chat-lines",
            f"{tmp_path}/absent.txt",
            "--output",
            f"{tmp_path}/out",
        )
        == 1
    )
    assert "absent.txt" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


@pytest.mark.usefixtures("spark")
def test_daily_job_reports_missing_log_day_for_text_input(tmp_path, capsys):
    inputs = write_text_inputs(tmp_path, messages=["u\tm\tword"], lexicon=["word"])
    assert exit_status("rising_words", *inputs, "--output", f"{tmp_path}/out") == 1
    assert "log_day" in capsys.readouterr().err


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["no_such_job"],
        ["clean_messages", "--chat-lines", "in"],
        ["clean_messages", "--chat-lines", "in", "--output", ""],
        ["clean_messages", "--chat-lines", "in", "--output", "out", "extra"],
        ["lexical_top3", "--messages", "in", "--output", "out"],
        ["vector_top3", "--tables", "in", "--output", "out", "--cap", "many"],
        ["vector_top3", "--tables", "in", "--output", "out", "--partitions", "0"],
    ],
)
def test_invalid_arguments_print_usage(capsys, arguments):
    assert exit_status(*arguments) == 2
    assert capsys.readouterr().err.startswith("usage: chatsieve")


def test_module_entry_point_help_lists_every_job():
    command = [sys.executable, "-m", "chatsieve", "--help"]
    root = Path(chatsieve.__file__).parents[1]
    result = subprocess.run(
        command, cwd=root, capture_output=True, text=True, check=True
    )
    assert set(discover_jobs()) <= set(result.stdout.split())


def test_readme_lists_every_job():
    readme = (
        Path(chatsieve.__file__).parents[1].joinpath("README.md").read_text("utf-8")
    )
    assert sorted(re.findall(r"^- `(\w+)`: ", readme, re.MULTILINE)) == list(
        discover_jobs()
    )
