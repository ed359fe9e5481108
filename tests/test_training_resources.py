"""Tests for the disk, memory and compute cost of training word vectors. All chat text is synthetic."""

import tracemalloc
from collections import Counter
from functools import partial
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from chatsieve.functions import skip_gram_steps
from chatsieve.functions.dense import normalize_rows
from chatsieve.functions.pair_packing import pack_pairs_by_block, unpack_pairs
from chatsieve.functions.skip_gram_steps import (
    init_vectors,
    train_pairs,
    window_pairs,
    compute_context_windows,
)
from chatsieve.operators.skip_gram import SkipGram, learn_word_vectors
from chatsieve.plans.vector.code_words import word_meaning_shift
from tests.support import assert_same_rows, day, make_source


def random_texts(spark, n_texts: int, n_words: int):
    words_expr = f"concat_ws(' ', transform(sequence(1, 10), place -> concat('w', pmod(xxhash64(id, place), {n_words}))))"
    return spark.range(n_texts, numPartitions=2).selectExpr(f"{words_expr} AS words")


def shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def new_vectors(n_words: int, dimension: int) -> list[np.ndarray]:
    hashes = np.random.default_rng(0).integers(0, 2**62, (2, n_words))
    return [init_vectors(hashes[i], dimension, as_contexts=bool(i)) for i in (0, 1)]


def peak_bytes(func, *args) -> int:
    tracemalloc.start()
    try:
        func(*args)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("n_blocks", [1, 3, 40])
def test_packing_preserves_all_pairs_and_assigns_correct_blocks(n_blocks):
    rng = np.random.default_rng(0)
    lengths = rng.integers(0, 12, 300)
    tokens = rng.choice(rng.integers(-(2**62), 2**62, 500), lengths.sum())
    ids, n_before, n_after = compute_context_windows(
        tokens, np.ones_like(tokens), lengths, rng.integers(0, 2**62, 300)
    )
    index_pairs = (
        (i, j)
        for i in range(len(ids))
        for j in range(i - int(n_before[i]), i + int(n_after[i]) + 1)
    )

    pair_counts = Counter()
    for word_block, context_block, packed in pack_pairs_by_block(
        ids, n_blocks, partial(window_pairs, n_before, n_after)
    ):
        word_ids, context_ids, word_indices, context_indices = unpack_pairs(packed)
        assert set(word_ids % n_blocks) == {word_block} and set(
            context_ids % n_blocks
        ) == {context_block}
        pair_counts.update(
            zip(word_ids[word_indices], context_ids[context_indices], strict=True)
        )
    assert pair_counts == Counter((ids[i], ids[j]) for i, j in index_pairs if i != j)


def test_packed_pairs_average_under_two_bytes_each(spark):
    # A text of ten tokens has 46 pairs on average.
    (n_bytes,) = (
        SkipGram(random_texts(spark, 20_000, 2_000))
        .pairs.agg(F.sum(length("pairs")))
        .first()
    )
    assert n_bytes < 2 * 46 * 20_000


def test_high_frequency_word_does_not_cause_task_skew(spark):
    texts_df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 'ha ha', format_string('a%d b%1$d', id % 200)) AS words"
    )
    pairs_per_task = Counter()
    for shift, block, packed in SkipGram(texts_df).pairs.collect():
        pairs_per_task[shift, block] += len(unpack_pairs(bytes(packed))[2])
    assert (
        pairs_per_task.total() == 6000
        and len(pairs_per_task) == 16
        and max(pairs_per_task.values()) < 1.6 * 6000 / 16
    )


def test_vectors_are_independent_of_token_batch_size(spark, monkeypatch):
    texts_df = random_texts(spark, 300, 50)
    expected_df = learn_word_vectors(texts_df, 8, width=2)
    monkeypatch.setattr("chatsieve.operators.skip_gram._TOKENS_AT_ONCE", 75)
    assert_same_rows(learn_word_vectors(texts_df, 8, width=2), expected_df)


def test_training_steps_do_not_accumulate_shuffle_files(spark):
    model = SkipGram(random_texts(spark, 300, 50), 2)
    files_before = shuffle_files(spark)
    model.train(8, passes=3)
    # Spark cleans up shuffles asynchronously, so the last step's two shuffles may still exist.
    assert (
        len({path.name.split("_")[1] for path in shuffle_files(spark) - files_before})
        <= 2
    )


def test_word_meaning_shift_cleans_up_intermediate_data(spark, tmp_path, monkeypatch):
    messages = [("u", "m", f"loan tea now {i}", None, day(4)) for i in range(30)]
    source = make_source(tmp_path, messages=messages, obvious_words=[("LOAN", "loan")])
    monkeypatch.setattr(
        "chatsieve.sources.workspace.shared_folder", lambda _: str(tmp_path / "shared")
    )
    assert word_meaning_shift(spark, source, passes=1, training_width=2).collect() == []
    assert list((tmp_path / "shared").iterdir()) == []


def test_vector_initialization_has_low_memory_overhead():
    assert peak_bytes(new_vectors, 20_000, 300) < 1.25 * 2 * 20_000 * 300 * 4


def test_task_memory_grows_sublinearly_with_pair_count():
    rng, peaks = np.random.default_rng(0), []
    for n_pairs in (1_000_000, 4_000_000):
        pairs = np.sort(rng.integers(0, 5000**2, n_pairs, np.uint32))
        peaks.append(
            peak_bytes(
                train_pairs,
                *new_vectors(5000, 2),
                pairs,
                np.ones(5000),
                (0.025, 0),
                rng,
            )
        )
    assert peaks[1] < 2 * peaks[0]


def test_merging_duplicate_pairs_is_lossless():
    pairs = np.sort(np.random.default_rng(0).zipf(1.3, 2_500_000))
    merged_pairs, counts = skip_gram_steps._merged(pairs)
    assert (
        np.array_equal(merged_pairs.repeat(counts), pairs)
        and len(merged_pairs) < len(pairs) / 4
    )


@pytest.mark.parametrize("dimension", [31, 300])
def test_large_task_merges_duplicate_pairs_and_still_learns_topics(
    monkeypatch, dimension
):
    # Each word shares one of 20 topics with its contexts, and each word-context pair occurs 24 times on average.
    rng = np.random.default_rng(0)
    n_scores = []
    sigmoid = skip_gram_steps._sigmoid
    word_indices = rng.integers(0, 1000, 1_200_000)
    pairs = np.sort(
        word_indices * 1000
        + rng.integers(0, 50, len(word_indices)) * 20
        + word_indices % 20
    )
    monkeypatch.setattr(
        skip_gram_steps,
        "_sigmoid",
        lambda scores: n_scores.append(scores.size) or sigmoid(scores),
    )
    word_vectors, context_vectors = new_vectors(1000, dimension)
    train_pairs(word_vectors, context_vectors, pairs, np.ones(1000), (0.025, 0), rng)

    assert sum(n_scores) < len(pairs) / 2
    nearest_neighbors = (
        normalize_rows(word_vectors) @ normalize_rows(word_vectors).T - 2 * np.eye(1000)
    ).argmax(axis=1)
    assert np.array_equal(nearest_neighbors % 20, np.arange(1000) % 20)
