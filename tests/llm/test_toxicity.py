from collections import Counter
from itertools import combinations
from math import sqrt
from random import Random
from string import ascii_lowercase

import numpy as np
import pytest

from chatsieve.llm import queries
from chatsieve.llm.string_kernel import DECAY, DEGREE, MAX_SKIPPED, LandmarkIndex
from chatsieve.llm.toxicity import ToxicityClassifier
from tests.llm.support import (
    documents,
    held_out_accuracy,
    count_ids,
    labelled,
    edge_case_rows,
    get_physical_plan,
    generate_prose,
)

# The toxic sentences and their obfuscated variants are synthetic test data.
INSULTS = ["idiot", "nitwit", "blockhead", "numbskull"]
OBFUSCATED_INSULTS = ["IDIOT!", "i d i o t", "n.i.t.w.i.t", "blockxhead", "numbskuull"]
OBFUSCATED_INSULTS += [
    "nit\u200bwit",
    "you-idiot",
    "blockheads",
    "1d1ot",
    "bl0ckh3ad!",
    "n!tw!t",
    "idiooooot",
]


@pytest.fixture(scope="module")
def classifier(spark):
    toxic = [
        f"{generate_prose(seed, 3)} {INSULTS[seed % 4]} {generate_prose(-seed, 3)}"
        for seed in range(1, 41)
    ]
    clean = [
        f"{generate_prose(seed, 8)} {word}"
        for seed, word in enumerate(["idiom", "block", "head", "number"] * 50, 100)
    ]
    return ToxicityClassifier(labelled(spark, toxic, clean))


def test_held_out_accuracy_on_sample_documents(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    clean_accuracy, toxic_accuracy = held_out_accuracy(
        queries.toxicity_scores(spark, input_dir), input_dir, "toxic", 0.5
    )
    assert clean_accuracy > 0.99 and toxic_accuracy > 0.9


def test_kernel_matches_brute_force_subsequence_enumeration():
    def build_unit_vector(word: str) -> Counter:
        weights, padded = Counter(), f" {word} "
        for indices in combinations(range(len(padded)), 3):
            if (n_skipped := indices[2] - indices[0] - 2) <= MAX_SKIPPED:
                weights[tuple(padded[i] for i in indices)] += DECAY**n_skipped
        norm = sqrt(sum(weight**2 for weight in weights.values()))
        return Counter(
            {subsequence: weight / norm for subsequence, weight in weights.items()}
        )

    words = ["a", "banana", "bandana", "aaaaaa", "ñandú", "漢字", "ananas"]
    vectors = list(map(build_unit_vector, words))
    expected = [
        [sum(left[key] * right[key] for key in left) ** DEGREE for right in vectors[:5]]
        for left in vectors
    ]
    assert LandmarkIndex(words[:5]).kernel_times(words, np.eye(5)) == pytest.approx(
        np.array(expected)
    )


def test_learns_insults_as_toxic_terms(classifier):
    assert sorted(classifier.witnesses) == sorted(INSULTS)


def test_detects_obfuscated_insult_at_end_of_long_text(spark, classifier):
    suffixes = [*OBFUSCATED_INSULTS, "idiom", "number", "a b c d"]
    docs = documents(
        spark,
        [
            (doc_id, f"{generate_prose(doc_id, 5000)} {suffix}")
            for doc_id, suffix in enumerate(suffixes)
        ],
    )
    assert [
        suffixes[doc_id] for doc_id in sorted(count_ids(classifier.keep_harmless(docs)))
    ] == suffixes[len(OBFUSCATED_INSULTS) :]


@pytest.mark.parametrize(("n_letters", "least_share"), [(1, 0.95), (2, 0.6)])
def test_recall_on_insults_with_inserted_letters(
    spark, classifier, n_letters, least_share
):
    rng = Random(0)
    words = [list(word) for word in INSULTS * 50]
    for letters in words * n_letters:
        letters.insert(rng.randrange(1, len(letters)), rng.choice(ascii_lowercase))
    docs = documents(
        spark,
        [
            (doc_id, f"{generate_prose(doc_id, 8)} {''.join(letters)}")
            for doc_id, letters in enumerate(words)
        ],
    )
    assert classifier.keep_harmless(docs).count() <= (1 - least_share) * len(words)


def test_does_not_flag_insult_substrings_or_alphanumeric_codes(spark, classifier):
    texts = [
        "idi",
        "wit",
        "nit",
        "numb",
        "skull",
        "10107",
        "0b96a8c8d79c4a5085c9",
        "sooooo",
    ]
    assert classifier.keep_harmless(documents(spark, enumerate(texts))).count() == len(
        texts
    )


def test_term_seen_in_long_clean_texts_is_flagged_only_in_short_text(spark):
    toxic = [f"{generate_prose(seed, 3)} idiot" for seed in range(40)] + [
        f"{generate_prose(seed, 3)} donkey" for seed in range(40, 52)
    ]
    clean = [
        f"{generate_prose(seed, 600)} {'donkey' * (seed < 102)}"
        for seed in range(100, 130)
    ]
    texts = [
        f"{generate_prose(1, 3000)} donkey",
        "You donkey",
        f"{generate_prose(2, 3000)} idiot",
    ]
    filtered_df = ToxicityClassifier(labelled(spark, toxic, clean)).keep_harmless(
        documents(spark, enumerate(texts))
    )
    assert list(count_ids(filtered_df)) == [0]


def test_handles_edge_case_rows(spark, classifier):
    docs = documents(
        spark, [*edge_case_rows(), (907, "idiot"), (None, "idiot")], clashing=True
    )
    scores = dict(docs.select("text", classifier.score()).collect())
    assert (
        0 < scores[None] == scores[""] == min(scores.values())
        and max(scores.values()) < 1
    )
    filtered_df = classifier.keep_harmless(docs)
    assert (
        filtered_df.dtypes == docs.dtypes
        and count_ids(filtered_df) == count_ids(edge_case_rows())
        and "Exchange" not in get_physical_plan(filtered_df)
    )
    assert classifier.keep_harmless(documents(spark, [])).collect() == []


def test_keeps_all_documents_without_training_data(spark):
    assert (
        ToxicityClassifier(labelled(spark, [], []))
        .keep_harmless(documents(spark, [(1, "idiot")]))
        .count()
        == 1
    )
