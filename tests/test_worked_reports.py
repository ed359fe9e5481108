"""Tests for the indexes and reports on inputs small enough to verify by hand. All text is synthetic."""

from math import sqrt

import pytest

from chatsieve.plans.corpus.counts import token_frequency
from chatsieve.plans.exemplars.condensing import condense_exemplars
from chatsieve.plans.lexical.index import inverted_index, lexicon_filter, posting_sizes
from chatsieve.plans.moderation.campaigns import reworded_campaigns
from chatsieve.plans.moderation.decisions import flag_changing_edits
from chatsieve.plans.moderation.summaries import advertised_numbers
from chatsieve.plans.moderation.tuning import label_confusion
from chatsieve.plans.vector.comparison import vector_precision_recall
from chatsieve.plans.vector.embeddings import message_vectors
from chatsieve.plans.vector.matching import vector_pairs
from chatsieve.plans.wordlists.pair_rules import word_pair_rules
from chatsieve.plans.wordlists.upkeep import keyword_hits, obvious_word_precision
from tests.samples import SHOW_AND_COUPON
from tests.support import assert_same_rows, at, day, make_source

DUPLICATED_MESSAGE = ("u", "1", " loan  cash loan")
LABEL_LIKE_UIN_MESSAGE = ("ON", "2", "cash")
HARMLESS_MESSAGE = ("u", "3", "Loan bet")
BLANK_MESSAGE = ("u", "4", " ")

TABLES = {
    "messages": [
        DUPLICATED_MESSAGE,
        DUPLICATED_MESSAGE,
        LABEL_LIKE_UIN_MESSAGE,
        HARMLESS_MESSAGE,
        BLANK_MESSAGE,
        ("u", "5", ""),
        (None, "6", "loan"),
    ],
    "exemplars": [
        ("ON", "loan cash"),
        ("ON", "loan cash"),
        ("TIED", "cash loan"),
        ("OFF", "loan"),
        ("ON", ""),
    ],
    "lexicon": ["loan", "loan", "cash", "unused", ""],
    "obvious_words": [("ON", "loan"), ("OFF", "loan"), ("ON", "bet"), ("ON", "bet")],
    "online_types": ["ON", "ON", "TIED"],
    "pretrained_vectors": [
        ("loan", [3.0, 0.0]),
        ("cash", [0.0, 3.0]),
        ("bet", [0.0, 0.0]),
        ("Loan", [1.0]),
    ],
}


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    return make_source(tmp_path_factory.mktemp("worked"), **TABLES)


def test_token_frequency(spark, source):
    expected = [
        ("loan", 4, 2, True),
        ("cash", 3, 3, True),
        ("Loan", 1, 1, False),
        ("bet", 1, 1, False),
    ]
    assert_same_rows(token_frequency(spark, source), expected)


def test_lexicon_filter(spark, source):
    expected = [
        *[("message", *DUPLICATED_MESSAGE, False, ["cash", "loan"])] * 2,
        ("message", *LABEL_LIKE_UIN_MESSAGE, False, ["cash"]),
        *[("exemplar", "ON", "", "loan cash", True, ["cash", "loan"])] * 2,
        ("exemplar", "TIED", "", "cash loan", True, ["cash", "loan"]),
        ("exemplar", "OFF", "", "loan", False, ["loan"]),
    ]
    assert_same_rows(lexicon_filter(spark, source), expected)


def test_inverted_index(spark, source):
    expected = [
        ("loan", "message", *DUPLICATED_MESSAGE, 4),
        ("loan", "exemplar", "ON", "", "loan cash", 2),
        ("loan", "exemplar", "TIED", "", "cash loan", 1),
        ("loan", "exemplar", "OFF", "", "loan", 1),
        ("cash", "message", *DUPLICATED_MESSAGE, 2),
        ("cash", "message", *LABEL_LIKE_UIN_MESSAGE, 1),
        ("cash", "exemplar", "ON", "", "loan cash", 2),
        ("cash", "exemplar", "TIED", "", "cash loan", 1),
    ]
    assert_same_rows(inverted_index(spark, source), expected)


def test_posting_sizes(spark, source):
    expected = [
        ("loan", 8, 1, 2, 2, 1 / 3),
        ("cash", 6, 2, 2, 4, 2 / 3),
        ("unused", 0, 0, 0, 0, 0.0),
    ]
    assert_same_rows(posting_sizes(spark, source), expected)


def test_posting_sizes_with_no_candidate_pairs(spark, tmp_path):
    assert_same_rows(
        posting_sizes(spark, make_source(tmp_path, lexicon=["loan"])),
        [("loan", 0, 0, 0, 0, 0.0)],
    )


def test_keyword_hits(spark, source):
    expected = [
        (*DUPLICATED_MESSAGE, "loan", "OFF", 2, 1, True),
        (*HARMLESS_MESSAGE, "bet", "ON", 1, 2, False),
    ]
    assert_same_rows(keyword_hits(spark, source), expected)


def test_message_vectors(spark, source):
    expected = [
        (*DUPLICATED_MESSAGE, 3, 3, [2.0, 1.0]),
        (*LABEL_LIKE_UIN_MESSAGE, 1, 1, [0.0, 3.0]),
        (*HARMLESS_MESSAGE, 2, 1, [0.0, 0.0]),
        (*BLANK_MESSAGE, 0, 0, [0.0, 0.0]),
    ]
    assert_same_rows(message_vectors(spark, source, dimension=2), expected)


def test_vector_pairs(spark, source):
    expected = [
        (*DUPLICATED_MESSAGE, "ON", "loan cash", 3 / sqrt(10), 2),
        (*DUPLICATED_MESSAGE, "TIED", "cash loan", 3 / sqrt(10), 2),
        (*DUPLICATED_MESSAGE, "OFF", "loan", 2 / sqrt(5), 1),
    ]
    assert_same_rows(vector_pairs(spark, source, dimension=2), expected)


def test_word_pair_rules(spark, tmp_path):
    labeled_texts = [("BET", "odds win win sure")] * 9 + [
        ("CLEAN", words) for words in ("odds win", "odds", "win")
    ]
    messages = [("u", str(i), words) for i, (_, words) in enumerate(labeled_texts)] * 2
    messages += [("v", "1", "win at odds"), ("v", "2", "win")]
    reviews = [
        (i, "u", str(i), verdict, at(0)) for i, (verdict, _) in enumerate(labeled_texts)
    ]
    rules_df = word_pair_rules(
        spark, make_source(tmp_path, messages=messages, reviews=reviews)
    )
    assert_same_rows(rules_df, [("BET", "odds", "win", 9, 10, 0.9, 1)])


def test_reworded_campaigns(spark, tmp_path):
    # Adjacent texts share four of six words and score 0.64. The first and last share three of seven and score 0.40.
    texts = ["a b c d e", "b c d e f", "c d e f g"]
    messages = [
        (str(i % 2), str(i), words, None, day(5))
        for i, words in enumerate(texts + texts[1:])
    ]
    messages += [
        ("u", "m", words, None, day(4)) for words in ("a b c e", "d x y z", "v w x y z")
    ]
    campaigns_df = reworded_campaigns(
        spark, make_source(tmp_path, messages=messages, lexicon=["d"])
    )
    assert_same_rows(
        campaigns_df, [(words, texts[1], 3, 5, 2, 0, day(5)) for words in texts]
    )


def test_condense_exemplars(spark, tmp_path):
    # The texts are sliding windows. A message matches an exemplar if they are identical or offset by one token.
    texts = [" ".join("abcdefghijkl"[start : start + 5]) for start in range(7)]
    message_texts = [
        words
        for words, count in zip(texts, (1, 0, 2, 1, 2, 0, 1), strict=True)
        for _ in range(count)
    ]
    tables = {
        "messages": [("u", str(i), words) for i, words in enumerate(message_texts)],
        "exemplars": [("A", texts[start]) for start in (1, 2, 3, 5)],
        "lexicon": list("abcdefghijkl"),
        "online_types": ["A"],
    }
    expected = [
        ("A", 1, texts[3], 5, 5, 5 / 7),
        ("A", 2, texts[1], 3, 1, 6 / 7),
        ("A", 3, texts[5], 3, 1, 1.0),
    ]
    assert_same_rows(
        condense_exemplars(spark, make_source(tmp_path, **tables)), expected
    )


def test_flag_changing_edits(spark, tmp_path):
    ad_text = "live show add wx"
    clean_text = "good morning"
    versions = {
        "slipped": [(clean_text, 1), (ad_text, 2), (ad_text, 9)],
        "covered": [(ad_text, 1), (clean_text, 2)],
        "tied": [(ad_text, 5), (clean_text, 5)],
        "unedited": [(ad_text, 1), (ad_text, 2)],
    }
    messages = [
        ("u", msgid, words, at(second))
        for msgid, rows in versions.items()
        for words, second in rows
    ]
    expected = [
        ("u", "slipped", ad_text, "SHOW", at(2), at(1), True),
        ("u", "covered", ad_text, "SHOW", at(1), at(2), False),
        ("u", "tied", ad_text, "SHOW", at(5), at(5), False),
    ]
    source = make_source(
        tmp_path,
        **SHOW_AND_COUPON
        | {"messages": messages[::2], "message_edits": messages[1::2]},
    )
    assert_same_rows(flag_changing_edits(spark, source), expected)


@pytest.fixture(scope="module")
def judged(tmp_path_factory) -> str:
    """Create five reviewed messages and one unreviewed. The first is duplicated and has a superseded verdict."""
    texts = ["live show add wx 55501"] * 2 + [
        "free coupon add wx 55501",
        "hello 55501 55501",
        "good day",
        "show 1234",
    ]
    messages = [
        (f"u{i % 3}", str(i), words, None, day(5 + i)) for i, words in enumerate(texts)
    ]
    verdicts = [(0, "CLEAN"), *enumerate(["SHOW", "CLEAN", "SHOW", "SHOW", "CLEAN"])]
    tables = {
        "messages": [*messages, messages[0]],
        "reviews": [
            (review_id, *messages[i][:2], verdict, at(0))
            for review_id, (i, verdict) in enumerate(verdicts)
        ],
        "obvious_words": [("SHOW", "show"), ("SPAM", "coupon"), ("SPAM", "unused")],
        "pretrained_vectors": [
            ("show", [1.0, 0.0]),
            ("coupon", [-1.0, 0.0]),
            ("55501", [0.0, 1.0]),
        ],
    }
    return make_source(tmp_path_factory.mktemp("judged"), **SHOW_AND_COUPON | tables)


def test_advertised_numbers(spark, judged):
    assert_same_rows(
        advertised_numbers(spark, judged), [("55501", "SHOW", 3, 4, 3, day(5))]
    )


def test_label_confusion(spark, judged):
    expected = [("SHOW", label, 1, 1 / 3) for label in ("SHOW", "SPAM", "")]
    assert_same_rows(
        label_confusion(spark, judged),
        [*expected, ("CLEAN", "SHOW", 1, 0.5), ("CLEAN", "", 1, 0.5)],
    )


def test_obvious_word_precision(spark, judged):
    expected = [
        ("show", "SHOW", 2, 1, 1, 0.5),
        ("coupon", "SPAM", 1, 0, 0, 0.0),
        ("unused", "SPAM", 0, 0, 0, None),
    ]
    assert_same_rows(obvious_word_precision(spark, judged), expected)


def test_vector_precision_recall(spark, judged):
    # The numeric token rotates each ad's vector 45 degrees from its exemplar, giving a cosine similarity of 0.707.
    # The coupon ad ties between SPAM and OFF. OFF wins the alphabetical tie-break but is not an active label.
    expected = [
        ("SHOW", 70, 1, 1, 2, 0.5, 1 / 3),
        ("SHOW", 90, 0, 0, 3, None, 0.0),
        ("SPAM", 70, 0, 0, 0, None, None),
        ("SPAM", 90, 0, 0, 0, None, None),
    ]
    assert_same_rows(
        vector_precision_recall(spark, judged, from_pct=70, step_pct=20, dimension=2),
        expected,
    )
