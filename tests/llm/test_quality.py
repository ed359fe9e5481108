import zlib

import numpy as np
import pytest

from chatsieve.llm import queries
from chatsieve.llm.additive_model import AdditiveModel
from chatsieve.llm.labels import sample_training_examples
from chatsieve.llm.quality import FEATURE_NAMES, QualityClassifier
from tests.llm.support import (
    documents,
    held_out_accuracy,
    count_ids,
    labelled,
    edge_case_rows,
    get_physical_plan,
    generate_prose,
)


def junk(seed: int) -> str:
    """Generate synthetic low-quality text by repeating words or inserting symbols."""
    words = generate_prose(seed, 20 + seed % 80).split()
    return (
        " ".join(word for word in words for _ in range(4))
        if seed % 2
        else "### ".join(words)
    )


@pytest.fixture(scope="module")
def classifier(spark):
    high_quality_texts = [generate_prose(seed, 20 + 3 * seed) for seed in range(100)]
    return QualityClassifier(labelled(spark, high_quality_texts, map(junk, range(100))))


def test_held_out_accuracy_on_sample_documents(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    assert (
        min(
            held_out_accuracy(
                queries.quality_scores(spark, input_dir), input_dir, "quality", 0.3
            )
        )
        > 0.97
    )


def test_learning_feature_interaction_requires_pairwise_terms():
    features = np.random.default_rng(0).normal(size=(4000, 4))
    labels = (features[:, 1] * features[:, 3] > 0).astype(float)
    baseline, pairwise = (
        AdditiveModel(features[:3000], labels[:3000], n_pairs, 60, 0.1)
        for n_pairs in (0, 1)
    )
    accuracy = [
        np.mean((model.probabilities(features[3000:]) > 0.5) == labels[3000:])
        for model in (baseline, pairwise)
    ]
    assert (1, 3) in pairwise.tables and accuracy[0] < 0.6 < 0.93 < accuracy[1]


def test_training_sample_is_capped_and_excludes_held_out_and_invalid_rows(spark):
    doc_rows = [
        *((doc_id, str(doc_id)) for doc_id in range(100)),
        (100, None),
        (None, "?"),
        (3, "3"),
    ]
    docs = documents(spark, doc_rows, clashing=True)
    label_rows = [
        *((doc_id, doc_id % 2) for doc_id in range(2, 101)),
        (0, None),
        (1, 0),
        (1, 1),
        (3, 1),
        (None, 1),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id BIGINT, quality INT")
    expected = [
        (str(doc_id), doc_id % 2 == 1)
        for doc_id in range(2, 100)
        if zlib.crc32(str(doc_id).encode()) % 5
    ]
    assert sorted(
        sample_training_examples(docs, labels_df, "quality").collect()
    ) == sorted(expected)
    assert (
        sample_training_examples(
            docs, labels_df.where("doc_id < 100"), "quality", max_examples=10
        ).count()
        == 10
    )


def test_filters_out_only_low_quality_documents(spark, classifier):
    docs = documents(
        spark,
        [
            (doc_id, generate_prose(doc_id, 150) if doc_id < 520 else junk(doc_id))
            for doc_id in range(500, 540)
        ],
    )
    assert set(count_ids(classifier.keep_good(docs))) == set(range(500, 520))
    assert {(name,) for name in FEATURE_NAMES} < classifier.tables().keys()


def test_handles_edge_case_rows(spark, classifier):
    docs = documents(spark, edge_case_rows(), clashing=True)
    scores = dict(docs.select("text", classifier.score()).collect())
    assert (
        all(0 <= score <= 1 for score in scores.values()) and scores[None] == scores[""]
    )
    filtered_df = classifier.keep_good(docs)
    assert filtered_df.dtypes == docs.dtypes and "Exchange" not in get_physical_plan(
        filtered_df
    )
    assert count_ids(filtered_df) == count_ids(
        row for row in edge_case_rows() if scores[row[1]] >= 0.3
    )
    assert classifier.keep_good(documents(spark, [])).collect() == []


def test_score_defaults_to_half_without_training_data(spark):
    assert documents(spark, [(1, "text")]).select(
        QualityClassifier(labelled(spark, [], [])).score()
    ).first() == (0.5,)
