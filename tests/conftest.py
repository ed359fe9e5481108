import os
from pathlib import Path

import pytest

from chatsieve.operators.side_table import BROADCAST_LIMIT_SETTING
from chatsieve.operators.skew import HOT_KEY_ROWS_SETTING
from chatsieve.operators.word_vectors import MATRIX_LIMIT_SETTING
from chatsieve.session import session_builder, settings
from tests.samples import generate_edge_case_tables
from tests.support import make_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.showConsoleProgress", "false")
        # Some tests simulate shuffle output loss more often than the default stage retry limit allows.
        .config("spark.stage.maxConsecutiveAttempts", "20")
        # Use a large, fractional-hour UTC offset to catch jobs that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the sample tables at three sizes: sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Return a folder containing the tables from `generate_edge_case_tables`."""
    return make_source(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def keys_are_hot(spark):
    """Force jobs to use salted joins, as they would on a very large corpus."""
    with settings(
        spark, {HOT_KEY_ROWS_SETTING: "1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield


@pytest.fixture
def nothing_is_small(spark, keys_are_hot):
    """Force salted joins and the non-broadcast code paths for word lists, exemplars and vectors."""
    with settings(spark, {BROADCAST_LIMIT_SETTING: "0", MATRIX_LIMIT_SETTING: "0"}):
        yield
