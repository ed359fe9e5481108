"""Tests that compare column expressions and per-batch helpers with naive implementations on random text."""

import re
from datetime import UTC, date, datetime
from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from chatsieve.functions import dense
from chatsieve.functions.cleaning import EMOJI_NAMES, cleaned
from chatsieve.functions.clock import utc_date, utc_hour
from chatsieve.functions.longest_match import LongestMatchSegmenter
from chatsieve.functions.scores import is_below_threshold_or_null, meets_threshold
from chatsieve.functions.text import digest, split_tab_fields
from tests.support import collect_sorted_rows

deterministic_settings = settings(deadline=None, database=None, derandomize=True)


def random_texts(spark, fragments: list[str]):
    rng = Random(0)
    texts = {"".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(3000)}
    return spark.createDataFrame(pa.table({"text": sorted(texts)}))


def test_single_pass_cleaning_matches_sequential_rules_and_is_idempotent(spark):
    fragments = [
        "[",
        "]",
        "微笑",
        "微",
        "[色]",
        "[OK]",
        "OK",
        "䷿",
        "一",
        "龥",
        "龦",
        "7",
        "７",
        ", ",
        "😀\n",
    ]
    emoji_pattern = re.compile("|".join(re.escape(f"[{name}]") for name in EMOJI_NAMES))
    texts_df = random_texts(spark, fragments)
    for text, cleaned_once, cleaned_twice in texts_df.select(
        "text", cleaned("text"), cleaned(cleaned("text"))
    ).collect():
        assert (
            cleaned_once
            == cleaned_twice
            == re.sub("[^0-9 ,一-龥]", "", emoji_pattern.sub("", text))
        )


def test_emoji_names_has_88_unique_entries():
    assert len(set(EMOJI_NAMES)) == len(EMOJI_NAMES) == 88


def test_split_tab_fields_drops_only_trailing_empty_fields(spark):
    texts_df = random_texts(spark, ["\t", "\t", "a", " ", "\n"])
    for text, fields in texts_df.select(
        "text", split_tab_fields(col("text"))
    ).collect():
        assert fields == (text.rstrip("\t").split("\t") if text.strip("\t") else [])


def test_digest_distinguishes_field_boundaries(spark):
    pairs_df = spark.sql(
        "VALUES ('ab', 'c'), ('a', 'bc'), ('', 'abc'), ('abc', '') AS pairs (one, other)"
    )
    assert pairs_df.select(digest("one", "other")).distinct().count() == 4


def test_utc_date_and_hour_before_and_after_epoch(spark):
    timestamps_df = spark.sql(
        "SELECT timestamp_micros(micros) AS instant FROM VALUES (-1L), (86399999999L) AS t (micros)"
    )
    assert collect_sorted_rows(
        timestamps_df.select(utc_date("instant"), utc_hour("instant"))
    ) == [
        (date(1969, 12, 31), datetime(1969, 12, 31, 23, tzinfo=UTC)),
        (date(1970, 1, 1), datetime(1970, 1, 1, 23, tzinfo=UTC)),
    ]


def test_threshold_checks_round_to_six_decimal_places(spark):
    scores_df = spark.sql("VALUES (0.4999994D), (0.4999996D), (NULL) AS scores (sim)")
    results = scores_df.select(
        meets_threshold("sim", 0.5), is_below_threshold_or_null("sim", 0.5)
    ).collect()
    assert list(map(tuple, results)) == [(False, True), (True, False), (None, True)]


@deterministic_settings
@given(st.text("甲乙丙12, "), st.sets(st.text("甲乙丙1,", min_size=1, max_size=4)))
def test_segmenter_matches_digit_sequence_or_longest_word(text, words):
    expected, remaining = [], text
    while remaining := remaining.lstrip(" "):
        digits = re.match("[0-9]+", remaining)
        expected.append(
            digits.group()
            if digits
            else max([remaining[0], *filter(remaining.startswith, words)], key=len)
        )
        remaining = remaining.removeprefix(expected[-1])
    assert LongestMatchSegmenter(words).cut(text) == " ".join(expected)


@deterministic_settings
@given(st.lists(st.text("abc ", max_size=40)), st.sampled_from([2, 30_000]))
def test_sum_token_vectors_is_independent_of_chunk_size(texts, dimension):
    words = ["a", "b", "ab"]
    matrix = np.random.default_rng(0).normal(size=(3, dimension))
    sums, n_known = dense.sum_token_vectors(
        pa.array(texts, pa.string()), pa.array(words), matrix
    )
    counts = np.array(
        [[text.split(" ").count(word) for word in words] for text in texts]
    ).reshape(-1, len(words))
    assert np.allclose(sums, counts @ matrix)
    assert list(n_known) == list(counts.sum(axis=1))


def test_top_k_per_group_sorts_descending_and_is_stable_for_near_ties():
    group_ids = np.array([0, 0, 0, 2, 2])
    cosines = np.array([0.5, 0.5 + 1e-9, 0.9, -1.0, 1.0])
    assert list(dense.top_k_per_group(group_ids, cosines, 2)) == [2, 0, 4, 3]
