"""Tests for the four main jobs on inputs small enough to verify by hand. All text is synthetic."""

from math import inf

from chatsieve.plans.chat.cleaning import clean_messages, load_chat_lines
from chatsieve.plans.lexical.matching import lexical_match_as_written, lexical_top3
from chatsieve.plans.vector.by_posting import vector_match_as_written
from chatsieve.plans.vector.matching import pretrained_vector_top3
from chatsieve.plans.vector.vocabulary import capped_vocabulary
from chatsieve.plans.wordlists.weights import keyword_importance, lexicon_weights
from tests.samples import SHOW_AND_COUPON
from tests.support import assert_same_rows, day, make_source

EMPTY_SLOT = ("", 0.0, 0)
BY_EXEMPLAR = {
    ("OFF", "", "coupon deal today", "coupon", "SPAM"): [
        ("SPAM", 0.0, 1),
        EMPTY_SLOT,
        EMPTY_SLOT,
    ],
    ("u1", "m1", "please add wx for live show", "show", "SHOW"): [
        ("SHOW", 0.643477, 4),
        ("SPAM", 0.180160, 2),
        ("SHOW", 0.169082, 2),
    ],
    ("u1", "m2", "free coupon today", "coupon", "SPAM"): [
        ("SPAM", 0.268195, 2),
        ("SHOW", 0.0, 1),
        EMPTY_SLOT,
    ],
    ("u3", "m4", "free lunch", "free", "SHOW"): [
        ("SHOW", 0.0, 1),
        ("SPAM", 0.0, 1),
        EMPTY_SLOT,
    ],
    ("u4", "m5", "live live show show free", "free", "SHOW"): [
        ("SHOW", 0.593090, 3),
        ("SHOW", 0.254079, 2),
        ("SPAM", 0.0, 1),
    ],
    ("u5", "m6", "add", "", ""): [("SHOW", 0.0, 1), ("SPAM", 0.0, 1), EMPTY_SLOT],
    ("u8", "m9", "wx", "", ""): [("SHOW", 0.0, 1), ("SPAM", 0.0, 1), EMPTY_SLOT],
    ("u9", "m10", "cam test", "", ""): [("SHOW", 0.0, 1), EMPTY_SLOT, EMPTY_SLOT],
}

COMPASS_TABLES = {
    "pretrained_vectors": [
        ("east", [1.0, 0.0]),
        ("north", [0.0, 1.0]),
        ("south", [0.0, -1.0]),
        ("west", [-1.0, 0.0]),
    ],
    "exemplars": [
        ("A", "east"),
        ("B", "east north"),
        ("C", "east west west"),
        ("D", "east west"),
        ("E", "south"),
    ],
    "messages": [
        ("u", "1", "east"),
        ("u", "2", "south north north"),
        ("u", "3", "east west"),
        ("u", "4", "other"),
    ],
}


def flatten_slots(slots_by_message: dict) -> list[tuple]:
    return [sum(slots, message) for message, slots in slots_by_message.items()]


def chat(*lines: str) -> list[tuple]:
    return [(line_id, day(4), line) for line_id, line in enumerate(lines)]


def test_field_count_ignores_trailing_empty_fields(spark, tmp_path):
    lines = chat("a\tb\t", "a\tb\tc", "a\tb\tc\t\t", "a\t\tc d", "\t\t", "a\tb\tc\td")
    rows = (
        load_chat_lines(spark, make_source(tmp_path, chat_lines=lines))
        .orderBy("line_id")
        .collect()
    )
    assert [row.n_fields for row in rows] == [2, 3, 3, 3, 0, 4]
    assert [row.text for row in rows] == [None, "c", "c", "c d", None, None]


def test_cleaning_strips_listed_codes_once_before_filtering_characters(spark, tmp_path):
    lines = chat(
        "u\t1\t你好[微笑]abc，加,我 QQ123！[龇牙][OK]",
        "u\t2\t[微[色]笑]",
        "u\t3\t[红包]hello",
    )
    expected = [("u", "1", "你好加,我 123龇牙"), ("u", "2", "微笑"), ("u", "3", "")]
    assert_same_rows(
        clean_messages(spark, make_source(tmp_path, chat_lines=lines)), expected
    )


def test_keyword_importance(spark, tmp_path):
    expected = [
        ("OFF", "coupon", 1, 1, 0.6990),
        ("OFF", "deal", 1, 0, 1.0414),
        ("OFF", "today", 1, 2, 0.4771),
        ("SHOW", "add", 1, 2, 0.3578),
        ("SHOW", "cam", 1, 1, 0.5242),
        ("SHOW", "free", 1, 3, 0.2258),
        ("SHOW", "live", 2, 3, 0.3010),
        ("SHOW", "show", 2, 3, 0.3010),
        ("SHOW", "wx", 1, 2, 0.3578),
        ("SPAM", "add", 1, 2, 0.4771),
        ("SPAM", "coupon", 1, 1, 0.6990),
        ("SPAM", "free", 1, 3, 0.3010),
        ("SPAM", "wx", 1, 2, 0.4771),
    ]
    assert_same_rows(
        keyword_importance(spark, make_source(tmp_path, **SHOW_AND_COUPON)), expected
    )


def test_word_count_above_row_count_gives_negative_infinite_importance_and_min_weight(
    spark, tmp_path
):
    source = make_source(
        tmp_path,
        messages=[("u", "m", "ha ha")],
        exemplars=[("A", "ha")],
        lexicon=["ha"],
    )
    assert_same_rows(keyword_importance(spark, source), [("A", "ha", 1, 2, -inf)])
    assert_same_rows(lexicon_weights(spark, source), [("ha", 1, 2, 0.6, 1.0)])


def test_lexicon_weights(spark, tmp_path):
    weights_df = lexicon_weights(
        spark, make_source(tmp_path, **SHOW_AND_COUPON)
    ).select("word", "weight")
    expected = {"add": 0.790849, "cam": 0.739794, "coupon": 0.879588, "wx": 0.790849}
    assert_same_rows(
        weights_df,
        list((expected | dict.fromkeys(["free", "live", "show"], 0.720412)).items()),
        1e-6,
    )


def test_lexical_top3_returns_distinct_exemplars(spark, tmp_path):
    assert_same_rows(
        lexical_top3(spark, make_source(tmp_path, **SHOW_AND_COUPON)),
        flatten_slots(BY_EXEMPLAR),
        1e-6,
    )


def test_posting_ranking_repeats_exemplar_for_each_shared_word(spark, tmp_path):
    slot_overrides = {
        "m1": [("SHOW", 0.643477, 4)] * 3,
        "m2": [("SPAM", 0.268195, 2)] * 2 + [("SHOW", 0.0, 1)],
        "m5": [("SHOW", 0.593090, 3)] * 3,
    }
    expected = {
        message: slot_overrides.get(message[1], slots)
        for message, slots in BY_EXEMPLAR.items()
    }
    matches_df = lexical_match_as_written(
        spark, make_source(tmp_path, **SHOW_AND_COUPON)
    )
    assert_same_rows(matches_df, flatten_slots(expected), 1e-6)


def test_empty_vector_slots_sort_last_and_zero_vector_has_no_matches(spark, tmp_path):
    expected = [
        ("u", "1", "east", 1.0, "A", 0.707107, "B", -1.0, "C"),
        ("u", "2", "south north north", 0.707107, "B", -1.0, "E", 0.0, ""),
        ("u", "3", "east west", 0.0, "", 0.0, "", 0.0, ""),
    ]
    assert_same_rows(
        pretrained_vector_top3(
            spark, make_source(tmp_path, **COMPASS_TABLES), dimension=2
        ),
        expected,
        1e-6,
    )


def test_posting_ranking_takes_index_words_from_one_word_exemplars_and_sorts_padding_above_negatives(
    spark, tmp_path
):
    expected = [
        ("u", "1", "east", 1.0, "A", 0.707107, "B", -1.0, "C"),
        ("u", "2", "south north north", 0.0, "", 0.0, "", -1.0, "E"),
        ("u", "3", "east west", 0.0, "", 0.0, "", 0.0, ""),
    ]
    assert_same_rows(
        vector_match_as_written(
            spark, make_source(tmp_path, **COMPASS_TABLES), dimension=2
        ),
        expected,
        1e-6,
    )


def test_vocabulary_excludes_words_at_frequency_cap(spark, tmp_path):
    messages = [("u", "1", "under " * 29_999), ("u", "2", "at " * 30_000)]
    source = make_source(
        tmp_path, messages=messages, exemplars=[("A", "under at absent")]
    )
    expected = [("absent", False), ("at", False), ("under", True)]
    assert_same_rows(capped_vocabulary(spark, source).select("word", "kept"), expected)
