"""Tests for the output and shuffled columns of `match_explanation`. All text is synthetic."""

import re

import pytest

from chatsieve.operators.side_table import BROADCAST_LIMIT_SETTING
from chatsieve.operators.skew import HOT_KEY_ROWS_SETTING
from chatsieve.plans.lexical.matching import match_explanation
from chatsieve.session import settings
from tests.support import assert_matches_sql, assert_same_rows, make_source

JOIN_STRATEGY_SETTINGS = {
    "plain": {},
    "salted": {HOT_KEY_ROWS_SETTING: "1"},
    "without_broadcasts": {HOT_KEY_ROWS_SETTING: "1", BROADCAST_LIMIT_SETTING: "0"},
}

# "loan" and "cash" have equal weights, "wire" has a higher weight, and "now" and "bet" have none.
TABLES = {
    "messages": [
        ("u", "1", " loan  cash now please"),
        ("u", "1", " loan  cash now please"),
        ("u", "1", "wire loan cash"),
        ("v", "1", " loan  cash now please"),
        ("", "", "loan loan"),
        ("w", "2", "cash cash bet"),
        ("w", "3", "bet now"),
        ("w", "4", " "),
        ("w", "5", ""),
        ("w", "6", None),
        ("w", "7", "loan\tcash"),
        ("w", None, "loan cash"),
        (None, "8", "loan cash"),
    ],
    "exemplars": [
        *[("ON", "wire now loan cash")] * 2,
        ("OFF", "loan cash"),
        ("ON", "x"),
        ("ON", None),
        (None, "bet"),
    ],
    "lexicon": ["loan", "loan", "cash", "wire", "bet", "", None],
    "online_types": ["ON", "ON", None],
}


@pytest.fixture
def route(spark, request):
    with settings(
        spark,
        JOIN_STRATEGY_SETTINGS[request.param]
        | {"spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield request.param


@pytest.fixture
def plan(spark, awkward, route, capsys) -> str:
    explanation_df = match_explanation(spark, awkward)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        explanation_df.explain("formatted")
    return re.sub(r"#\w+", "", capsys.readouterr().out)


def shuffled_columns(plan: str) -> list[set[str]]:
    return [
        set(names.split(", "))
        for names in re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    ]


@pytest.mark.parametrize("route", JOIN_STRATEGY_SETTINGS, indirect=True)
def test_handles_edge_case_rows_and_tied_weights(spark, tmp_path, route):
    tied_fields = (
        " loan  cash now please",
        ["cash", "loan", "now"],
        ["please"],
        ["wire"],
        "cash",
    )
    expected = [
        ("u", "1", *tied_fields),
        ("v", "1", *tied_fields),
        ("u", "1", "wire loan cash", ["cash", "loan", "wire"], [], ["now"], "wire"),
        ("", "", "loan loan", ["loan"], [], ["cash", "now", "wire"], "loan"),
        ("w", "2", "cash cash bet", ["cash"], ["bet"], ["loan", "now", "wire"], "cash"),
    ]
    explanation_df = match_explanation(spark, make_source(tmp_path, **TABLES))
    assert_same_rows(explanation_df.drop("label", "exemplar_words", "sim"), expected)


@pytest.mark.parametrize("route", ["salted", "without_broadcasts"], indirect=True)
def test_large_input_join_strategies_match_sql(spark, awkward, route):
    assert (
        assert_matches_sql(
            match_explanation(spark, awkward), match_explanation, awkward
        )
        > 0
    )


@pytest.mark.parametrize("route", ["plain", "salted"], indirect=True)
def test_shuffles_messages_as_ids_and_matches_without_explanation_columns(plan):
    text_id_shuffles = [
        columns - {"salt"} for columns in shuffled_columns(plan) if "text_id" in columns
    ]
    assert [columns for columns in text_id_shuffles if "uin" in columns] == [
        {"uin", "msgid", "text_id"}
    ]
    assert not set().union(*text_id_shuffles) & {
        "label",
        "exemplar_words",
        "shared_words",
        "message_only",
        "exemplar_only",
    }


@pytest.mark.parametrize("route", ["without_broadcasts"], indirect=True)
def test_large_exemplar_table_joins_materialized_matches_before_building_word_arrays(
    plan,
):
    assert not re.search("Broadcast|Window", plan)
    assert not set().union(*shuffled_columns(plan)) & {
        "shared_words",
        "message_only",
        "exemplar_only",
    }
