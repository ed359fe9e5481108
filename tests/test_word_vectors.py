"""Tests for the jobs that train word vectors. Values depend on training, so these check invariants and quality.

All chat text is synthetic.
"""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from chatsieve.operators.side_table import BROADCAST_LIMIT_SETTING, SideTable
from chatsieve.operators.skip_gram import SkipGram, learn_word_vectors
from chatsieve.plans.vector.by_posting import vector_top3_as_written
from chatsieve.plans.vector.code_words import word_meaning_shift
from chatsieve.plans.vector.embeddings import train_word_vectors
from chatsieve.plans.vector.matching import pretrained_vector_top3, vector_top3
from chatsieve.session import settings
from chatsieve.sources.inputs import Inputs
from tests.brute_force import ReferenceTables, direction, tokens
from tests.samples import SHOW_AND_COUPON
from tests.support import assert_same_rows, day, make_source, paths_for


def as_vectors(vectors_df) -> dict[str, np.ndarray]:
    table = vectors_df.toArrow()
    return dict(zip(table["word"].to_pylist(), table["vector"].to_numpy(), strict=True))


def top_three(tables: ReferenceTables, vectors: dict[str, np.ndarray]) -> list[tuple]:
    vocabulary, rows = tables.vocabulary(), []
    exemplar_vectors = {
        exemplar: direction(exemplar[1], vectors) for exemplar in tables.exemplars
    }
    for message in tables.messages:
        if index_words := vocabulary.intersection(tokens(message[2])):
            message_vec = direction(message[2], vectors)
            candidates = [
                (float(message_vec @ exemplar_vec), label)
                for (label, words), exemplar_vec in sorted(exemplar_vectors.items())
                if message_vec is not None
                and exemplar_vec is not None
                and index_words.intersection(tokens(words))
            ]
            slots = (
                sorted(candidates, key=lambda pair: -round(pair[0], 6))
                + [(0.0, "")] * 3
            )
            rows.append(sum(slots[:3], message))
    return rows


def top_postings(
    tables: ReferenceTables, vectors: dict[str, np.ndarray]
) -> list[tuple]:
    def select_top3(candidates: list[tuple]) -> list[tuple]:
        return sorted(
            candidates,
            key=lambda entry: (-round(entry[0], 6), entry[2] == "", *entry[1:]),
        )[:3]

    vocabulary = tables.vocabulary() & {words for _, words in tables.exemplars}
    entries = defaultdict(list)
    for row in tables.rows:
        message_vec = direction(row[2], vectors)
        for word in filter(vocabulary.__contains__, tokens(row[2])):
            matches = [
                (float(message_vec @ exemplar_vec), label, words)
                for label, words in tables.exemplars
                for _ in range(tokens(words).count(word))
                if message_vec is not None
                and (exemplar_vec := direction(words, vectors)) is not None
            ]
            entries[row[:3]] += (select_top3(matches) + [(0.0, "", "")] * 3)[:3]
    return [
        sum((entry[:2] for entry in select_top3(slots)), message)
        for message, slots in entries.items()
    ]


def check_trained_words(vectors_df, tables: ReferenceTables, dimension: int) -> None:
    vocabulary = tables.vocabulary()
    texts = [tokens(row[2]) for row in tables.rows] + [
        tokens(words) for _, words in tables.exemplars
    ]
    counts = Counter(
        word for words in texts if vocabulary.intersection(words) for word in words
    )
    assert_same_rows(
        vectors_df.select("word", "n_occurrences"),
        [pair for pair in counts.items() if pair[1] >= 5],
    )
    matrix = np.array(list(as_vectors(vectors_df).values()))
    assert matrix.shape[1] == dimension
    assert np.isfinite(matrix).all()
    assert matrix.any(axis=1).all()


def test_saved_vectors_cover_frequent_words_and_are_reusable_for_matching(
    spark, awkward, tmp_path
):
    tables = ReferenceTables(awkward)
    vectors_path = str(tmp_path / "vectors")
    vectors_df = train_word_vectors(spark, awkward, vectors_path)
    check_trained_words(vectors_df, tables, 300)

    source = paths_for(pretrained_vector_top3, awkward, pretrained_vectors=vectors_path)
    matches_df = pretrained_vector_top3(spark, source, dimension=300)
    assert_same_rows(matches_df, top_three(tables, as_vectors(vectors_df)))


def test_trains_every_word_in_large_vocabulary(spark):
    # Each word occurs five times, between its group's marker tokens. The groups are only separable after training.
    texts_df = spark.range(5 * 210_000).selectExpr(
        "format_string('a%d w%d b%1$d', id % 2, id % 210000) AS words"
    )
    vectors = as_vectors(learn_word_vectors(texts_df, 8))
    assert len(vectors) == 210_004
    matrix = np.array([vectors[f"w{i}"] for i in range(210_000)])
    predicted_groups = (matrix - matrix.mean(axis=0)) @ (
        matrix[1::2].mean(axis=0) - matrix[::2].mean(axis=0)
    ) > 0
    assert np.mean(predicted_groups == np.arange(210_000) % 2) > 0.99


def test_high_frequency_word_does_not_skew_block_pairs(spark):
    df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 'ha ha', format_string('a%d b%1$d', id % 200)) AS words"
    )
    task_sizes_df = (
        SkipGram(df).pairs.groupBy("shift", "block").agg(F.sum(length("pairs")))
    )
    sizes = [size for *_, size in task_sizes_df.collect()]
    assert len(sizes) == 16 and np.max(sizes) < 1.6 * np.mean(sizes)


def test_vectors_are_independent_of_input_partitioning(spark, awkward):
    texts_df = Inputs(spark, awkward).messages.select("words")
    single_partition_df, multi_partition_df = (
        learn_word_vectors(texts_df.repartition(n), 8, width=2) for n in (1, 5)
    )
    assert_same_rows(single_partition_df, multi_partition_df, tolerance=1e-4)


def test_word_vectors_cluster_by_label(spark, data_dir):
    source = str(data_dir / "sf0.1")
    labels = defaultdict(set)
    for label, words in ReferenceTables(source).exemplars:
        for word in tokens(words):
            labels[word].add(label)
    vectors = as_vectors(train_word_vectors(spark, source))
    words = [word for word in vectors if len(labels[word]) == 1]
    matrix = np.array([direction(word, vectors) for word in words])
    nearest = (matrix @ matrix.T - 2 * np.eye(len(words))).argmax(axis=1)
    assert (
        np.mean(
            [
                labels[word] == labels[words[i]]
                for word, i in zip(words, nearest, strict=True)
            ]
        )
        >= 0.2
    )


@pytest.mark.parametrize(
    ("job", "brute_force"),
    [(vector_top3, top_three), (vector_top3_as_written, top_postings)],
)
def test_ranks_matches_using_trained_vectors(
    spark, awkward, monkeypatch, job, brute_force
):
    vector_dfs = []

    def spy_learn_word_vectors(*args, **kwargs):
        vector_dfs.append(learn_word_vectors(*args, **kwargs))
        return vector_dfs[0]

    monkeypatch.setattr(
        "chatsieve.operators.vector.learn_word_vectors", spy_learn_word_vectors
    )
    assert_same_rows(
        job(spark, awkward),
        brute_force(ReferenceTables(awkward), as_vectors(vector_dfs[0])),
    )


@pytest.mark.parametrize(
    ("job", "brute_force"),
    [(vector_top3, top_three), (vector_top3_as_written, top_postings)],
)
def test_words_over_broadcast_limit_are_scored_without_broadcasting(
    spark, tmp_path, monkeypatch, job, brute_force
):
    rng = Random(0)
    words = [f"w{rank}" for rank in range(80)]
    texts = (
        " ".join(rng.choices(words, [1 / (rank + 9) for rank in range(80)], k=6))
        for _ in range(300)
    )
    messages = [("u", str(i), text) for i, text in enumerate(texts)]
    source = make_source(
        tmp_path,
        messages=messages,
        exemplars=[("A", "w0"), ("B", "w60"), ("C", "w0 w1 w70")],
    )
    vector_dfs = []
    collected_tables = []
    original_to_arrow = SideTable.to_arrow

    def spy_learn_word_vectors(*args, **kwargs):
        vector_dfs.append(learn_word_vectors(*args, **kwargs))
        return vector_dfs[0]

    def spy_to_arrow(table, *columns):
        collected_tables.append(original_to_arrow(table, *columns))
        return collected_tables[-1]

    monkeypatch.setattr(
        "chatsieve.operators.vector.learn_word_vectors", spy_learn_word_vectors
    )
    monkeypatch.setattr(SideTable, "to_arrow", spy_to_arrow)
    with settings(spark, {BROADCAST_LIMIT_SETTING: "30000"}):
        matches_df = job(spark, source, training_width=1)
    assert (
        collected_tables and max(table.nbytes for table in collected_tables) <= 30_000
    )
    assert_same_rows(
        matches_df, brute_force(ReferenceTables(source), as_vectors(vector_dfs[0]))
    )


def test_all_slots_are_empty_when_no_word_meets_min_count(spark, tmp_path):
    source = make_source(
        tmp_path,
        **SHOW_AND_COUPON | {"messages": [("u", "m", "cam test"), ("u", "n", "other")]},
    )
    assert_same_rows(
        vector_top3(spark, source), [("u", "m", "cam test", 0.0, "", 0.0, "", 0.0, "")]
    )


def test_meaning_shift_reports_only_word_that_moves_to_ad_context(spark, tmp_path):
    rng = Random(0)
    topics = {
        topic: [f"{topic}{i}" for i in range(8)]
        for topic in ("food", "sport", "work", "loan")
    }
    messages = []
    for day_number, code_word_topic in ((4, "food"), (5, "food"), (6, "loan")):
        for topic, words in topics.items():
            words = [*words, "tea"] if topic == code_word_topic else words
            messages += [
                ("u", "m", " ".join(rng.sample(words, 6)), None, day(day_number))
                for _ in range(150)
            ]
    source = make_source(tmp_path, messages=messages, obvious_words=[("LOAN", "loan0")])

    shifts_df = word_meaning_shift(spark, source).select(
        "log_day", "word", "obvious_word", "label", "reliable"
    )
    assert_same_rows(shifts_df, [(day(6), "tea", "loan0", "LOAN", True)])


@pytest.mark.parametrize("seed", [10, 20])
def test_reliable_shifts_detect_injected_code_words(spark, tmp_path, seed):
    rng = Random(seed)
    topics = [[f"t{topic}w{rank}" for rank in range(60)] for topic in range(12)]
    code_words = {rng.choice(words[10:30]) for words in topics[2:]}
    messages = []
    for day_number in (4, 5, 6):
        for topic, words in enumerate(topics):
            for _ in range(250):
                text = rng.choices(words, [1 / (rank + 3) for rank in range(60)], k=6)
                text += rng.sample(rng.choice(topics), 2)
                text += (
                    rng.sample(sorted(code_words), 2)
                    if (day_number, topic) == (6, 0)
                    else []
                )
                messages.append(
                    (
                        "u",
                        "m",
                        " ".join(rng.sample(text, len(text))),
                        None,
                        day(day_number),
                    )
                )
    source = make_source(
        tmp_path,
        messages=messages,
        obvious_words=[("LOAN", word) for word in topics[0][:3]],
    )

    detected_words = {
        row.word
        for row in word_meaning_shift(spark, source, seed=seed)
        .where("reliable")
        .collect()
    }
    assert len(detected_words & code_words) >= 0.8 * len(code_words)
    assert len(detected_words & code_words) >= 0.8 * len(detected_words)
