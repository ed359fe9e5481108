"""Tests for grouping rewordings, checked against a brute-force pairwise comparison. All chat text is synthetic."""

from collections import defaultdict
from itertools import combinations
from math import log
from random import Random

import pytest

from chatsieve.operators.rewordings import find_rewording_groups
from chatsieve.operators.side_table import SideTable
from chatsieve.operators.word_list import WordList


def compute_actual_groups(
    spark, texts: list[set[str]], weights: dict[str, float], threshold: float
) -> set[frozenset]:
    texts_df = spark.createDataFrame(
        list(enumerate(map(" ".join, texts))), "text_id LONG, words STRING"
    )
    weights_df = spark.createDataFrame(
        list(weights.items()), "word STRING, unit_weight DOUBLE"
    ).coalesce(1)
    groups = defaultdict(set)
    for text_id, group_id in find_rewording_groups(
        texts_df, WordList(weights_df), SideTable.of(weights_df), threshold
    ).collect():
        groups[group_id].add(text_id)
    return {frozenset(members) for members in groups.values() if len(members) > 1}


def compute_expected_groups(
    texts: list[set[str]], weights: dict[str, float], threshold: float
) -> set[frozenset]:
    groups = [frozenset([text_id]) for text_id in range(len(texts))]
    totals = [sum(weights.get(word, 1) for word in text) for text in texts]
    for i, j in combinations(range(len(texts)), 2):
        if j not in groups[i] and weights.keys() & (
            shared_words := texts[i] & texts[j]
        ):
            shared_weight = sum(weights.get(word, 1) for word in shared_words)
            if (
                round(
                    1
                    - 3
                    ** (
                        -shared_weight
                        / (totals[i] + totals[j] - shared_weight)
                        * log(len(shared_words))
                    ),
                    6,
                )
                >= threshold
            ):
                for member in (merged_group := groups[i] | groups[j]):
                    groups[member] = merged_group
    return {members for members in groups if len(members) > 1}


def count_shuffle_records(spark, job_group: str) -> int:
    context = spark._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    attempts = map(
        context.statusStore().lastStageAttempt, filter(tracker.getStageInfo, stages)
    )
    return sum(attempt.shuffleWriteRecords() for attempt in attempts)


@pytest.mark.parametrize(
    ("threshold", "heavy", "tile_words"),
    [(0.5, 128, 10**6), (0.65, 9, 1500), (0.0, 9, 1500)],
)
def test_groups_match_brute_force_comparison(
    spark, monkeypatch, threshold, heavy, tile_words
):
    monkeypatch.setattr("chatsieve.operators.rewordings._HEAVY_TEXT", heavy)
    monkeypatch.setattr("chatsieve.operators.rewordings._TILE_WORDS", tile_words)
    rng = Random(1)
    words = [f"w{i}" for i in range(1500)]
    weights = {word: rng.uniform(1, 3) for word in words[::5]}
    texts = [set(rng.sample(words[:45], rng.randint(1, 8))) for _ in range(900)]
    for _ in range(8):
        template_words = rng.sample(words, 220)
        texts += [
            set(rng.sample(template_words, length)) for length in (20, 35, 60, 100, 150)
        ]
    expected = compute_expected_groups(texts, weights, threshold)
    assert (
        expected and compute_actual_groups(spark, texts, weights, threshold) == expected
    )


def test_overlapping_texts_below_similarity_threshold_are_not_shuffled_as_pairs(spark):
    # Over a third of the 4.5 million pairs share a word, but almost none reach the similarity threshold.
    rng = Random(2)
    words = [f"w{i}" for i in range(200)]
    texts = [set(rng.sample(words, 10)) for _ in range(3000)]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "rewordings")
    try:
        groups = compute_actual_groups(
            spark, [*texts, texts[0] | {"now"}], dict.fromkeys(words, 1.0), 0.7
        )
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert groups == {frozenset([0, 3000])}
    assert 0 < count_shuffle_records(spark, "rewordings") < 30 * len(texts)
