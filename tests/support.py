"""Test helpers for building input tables, comparing results and simulating job crashes."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from itertools import count
from math import isclose
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from chatsieve.definitions import load_job_sql
from chatsieve.jobs import get_job_inputs
from chatsieve.sources import files
from chatsieve.sources.inputs import table_path
from chatsieve.sources.schemas import TABLE_SCHEMAS

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "ARRAY<FLOAT>": pa.list_(pa.float32()),
}


def day(day_of_month: int) -> date:
    return date(2024, 3, day_of_month)


def at(seconds: float, day_of_month: int = 4) -> datetime:
    """Return the timestamp `seconds` after midnight UTC on the given day of March 2024."""
    return datetime(2024, 3, day_of_month, tzinfo=UTC) + timedelta(seconds=seconds)


def write_rows(path: Path, table_name: str, rows) -> None:
    """Write tuples to a Parquet file using the input table's schema. Missing trailing values are null."""
    fields = (field.split() for field in TABLE_SCHEMAS[table_name].split(", "))
    schema = pa.schema((column, _ARROW_TYPES[sql_type]) for column, sql_type in fields)
    records = [
        dict(zip(schema.names, row if isinstance(row, tuple) else (row,), strict=False))
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def make_source(input_dir: Path, **tables) -> str:
    """Write every input table to `input_dir` and return its path. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        write_rows(input_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(input_dir)


def paths_for(job, input_dir: Path | str, **overrides) -> dict:
    """Return the paths of the job's declared inputs, with any overrides applied."""
    return {
        name: table_path(input_dir, name) for name in get_job_inputs(job)
    } | overrides


def read_rows(input_dir: Path | str, table_name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(table_path(input_dir, table_name)).to_pylist()
    ]


def read_output_lines(output_dir: Path) -> list[str]:
    """Return the sorted lines from all part files in a text output directory."""
    return sorted(
        line
        for part in output_dir.glob("part-*")
        for line in part.read_text("utf-8").split("\n")[:-1]
    )


def run_sql(sql: str, input_dir: Path | str) -> pa.Table:
    with duckdb.connect(config={"threads": 2}) as conn:
        conn.execute("SET TimeZone = 'UTC'; SET enable_progress_bar = false")
        for name in TABLE_SCHEMAS:
            conn.read_parquet(table_path(input_dir, name)).create_view(name)
        return conn.sql(sql).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    exact_values = [value for value in row if not isinstance(value, (float, list))]
    rounded_floats = [f"{value:.6f}" for value in row if isinstance(value, float)]
    return [(value is not None, value) for value in exact_values], rounded_floats


def collect_sorted_rows(result: DataFrame | pa.Table | list) -> list[tuple]:
    """Collect rows as tuples, sorted by a key that tolerates floating-point error."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = [tuple(row.values()) for row in result.to_pylist()]
    return sorted(result, key=_sort_key)


def _approx_equal(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        return isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _approx_equal(a, b, tolerance) for a, b in zip(left, right, strict=True)
        )
    return left == right


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _approx_equal(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def assert_matches_sql(result_df: DataFrame, job, input_dir: Path | str) -> int:
    """Assert that the schema and rows match the job's reference SQL run on `input_dir`. Return the row count."""
    expected = run_sql(load_job_sql(job), input_dir)
    actual_schema = result_df.schema.simpleString()
    expected_schema = from_arrow_schema(expected.schema).simpleString()
    assert (
        actual_schema == expected_schema
    ), f"got {actual_schema}\nwanted {expected_schema}"
    assert_same_rows(result_df, expected)
    return expected.num_rows


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the entire application."""


@contextmanager
def stopping(
    path_part: str, occurrence: int = 1, *, after: bool = False
) -> Iterator[None]:
    """Crash the enclosed job just before (or just after) its n-th commit to a path containing `path_part`."""
    original_commit = files.finish_draft
    match_counter = count(1)

    def commit_or_crash(spark, staging_path: str, path: str) -> None:
        should_crash = path_part in path and next(match_counter) == occurrence
        if after or not should_crash:
            original_commit(spark, staging_path, path)
        if should_crash:
            raise SimulatedCrash("stopped on purpose")

    with patch.object(files, "finish_draft", commit_or_crash):
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped on purpose"
        ):
            yield
