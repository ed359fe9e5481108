"""Tests that `message_vectors` scans its messages once and handles edge cases. All messages are synthetic."""

import pytest
from pyspark.sql.functions import udf

from chatsieve.operators.word_vectors import DEFAULT_MATRIX_LIMIT, MATRIX_LIMIT_SETTING
from chatsieve.plans.vector.embeddings import message_vectors
from chatsieve.session import settings
from chatsieve.sources.inputs import table_path
from tests.support import assert_same_rows, make_source, paths_for

MESSAGES = [
    ("u", "1", " loan  cash loan"),
    ("u", "1", " loan  cash loan"),
    ("u", "1", "cash short"),
    ("", "", "cash short"),
    ("v", "2", "unknown"),
    ("v", "3", " "),
    ("v", "4", ""),
    ("v", "5", None),
    ("v", "6", "loan\tcash"),
    ("v", None, "loan"),
    (None, "7", "loan"),
]
VECTORS = [
    ("loan", [3.0, 0.0]),
    ("cash", [0.0, 3.0]),
    ("short", [1.0]),
    ("unknown", None),
]


@pytest.fixture(
    params=[DEFAULT_MATRIX_LIMIT, 0], ids=["broadcast", "joined"], autouse=True
)
def either_route(spark, request):
    with settings(spark, {MATRIX_LIMIT_SETTING: str(request.param)}):
        yield


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    return make_source(
        tmp_path_factory.mktemp("embedded"),
        messages=MESSAGES,
        pretrained_vectors=VECTORS,
    )


def test_every_message_is_read_once(spark, source):
    rows_read = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def count_row() -> bool:
        rows_read.add(1)
        return True

    messages_df = spark.read.parquet(table_path(source, "messages")).where(
        count_row.asNondeterministic()()
    )
    message_vectors(
        spark, paths_for(message_vectors, source, messages=messages_df), dimension=2
    ).collect()
    assert rows_read.value == len(MESSAGES)


def test_handles_edge_case_rows(spark, source, tmp_path):
    expected = [
        ("u", "1", " loan  cash loan", 3, 3, [2.0, 1.0]),
        ("u", "1", "cash short", 2, 1, [0.0, 1.5]),
        ("", "", "cash short", 2, 1, [0.0, 1.5]),
        ("v", "2", "unknown", 1, 0, [0.0, 0.0]),
        ("v", "3", " ", 0, 0, [0.0, 0.0]),
    ]
    output_path = str(tmp_path / "vectors")
    assert_same_rows(message_vectors(spark, source, output_path, dimension=2), expected)
    assert_same_rows(spark.read.parquet(output_path), expected)


def test_handles_empty_messages_table(spark, tmp_path):
    assert (
        message_vectors(
            spark, make_source(tmp_path, pretrained_vectors=VECTORS), dimension=2
        ).collect()
        == []
    )
