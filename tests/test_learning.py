"""Tests for classification, calibration and clustering: invariants, and model quality on held-out verdicts.

All chat text and verdicts are synthetic.
"""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from chatsieve.plans.learning.calibration import match_calibration
from chatsieve.plans.learning.classifier import label_classifier, train_classifier
from chatsieve.plans.learning.clusters import unmatched_message_clusters
from tests.brute_force import ReferenceTables, direction
from tests.samples import SHOW_AND_COUPON, generate_edge_case_tables
from tests.support import assert_same_rows, at, day, make_source, collect_sorted_rows


def assert_consistent_per_text(rows: list, *columns: str) -> None:
    values_by_text = defaultdict(set)
    for row in rows:
        values_by_text[row.words].add(tuple(row[column] for column in columns))
    assert {len(values) for values in values_by_text.values()} == {1}


def recent_ids(tables: ReferenceTables) -> set[tuple[str, str]]:
    last_day = max(row[4] for row in tables.rows)
    return {row[:2] for row in tables.rows if row[4] >= last_day - timedelta(days=1)}


def test_classifier_labels_all_suspicious_messages_and_saved_model_reproduces_predictions(
    spark, awkward, tmp_path
):
    tables = ReferenceTables(awkward)
    predictions_df = label_classifier(spark, awkward, str(tmp_path / "first"))
    rows = predictions_df.collect()
    assert sorted(row[:3] for row in rows) == sorted(tables.suspicious)
    assert {row.label for row in rows} <= {label for label, _ in tables.exemplars}
    assert all(0 <= row.confidence <= 1 for row in rows)
    assert_consistent_per_text(rows, "label", "confidence")

    source_without_exemplars = make_source(
        tmp_path / "later", **generate_edge_case_tables() | {"exemplars": []}
    )
    assert_same_rows(
        label_classifier(
            spark, source_without_exemplars, model=f"{tmp_path}/first/model"
        ),
        predictions_df,
    )


@pytest.mark.parametrize(
    ("exemplars", "expected"), [([], (None, None)), ([("ONLY", " ")], ("ONLY", 1.0))]
)
def test_classifier_handles_fewer_than_two_classes(
    spark, tmp_path, exemplars, expected
):
    predictions_df = label_classifier(
        spark, make_source(tmp_path, **SHOW_AND_COUPON | {"exemplars": exemplars})
    )
    assert (
        collect_sorted_rows(predictions_df.select("label", "confidence"))
        == [expected] * 7
    )


def test_classifier_does_not_truncate_large_vocabulary(spark):
    words_expr = "array_join(transform(sequence(1, 1000), n -> concat(id, '_', n)), ' ') AS words"
    classifier = train_classifier(
        spark.range(300).selectExpr("string(id % 2) AS label", words_expr)
    )
    assert classifier.stages[-1].numFeatures > 300_000


def test_classifier_accuracy_on_unseen_verdicts(spark, data_dir):
    source = str(data_dir / "sf0.01")
    tables = ReferenceTables(source)
    labels = {label for label, _ in tables.exemplars}
    pairs = [
        (row.label, tables.verdicts.get(row[:2]))
        for row in label_classifier(spark, source).collect()
    ]
    is_correct = [label == verdict for label, verdict in pairs if verdict in labels]
    assert len(is_correct) >= 100
    assert np.mean(is_correct) >= 0.75


def test_held_out_verdicts_do_not_leak_into_calibration(spark, awkward, tmp_path):
    tables = ReferenceTables(awkward)
    inputs = generate_edge_case_tables()
    held_out_ids = recent_ids(tables)
    scored_df = match_calibration(spark, awkward, str(tmp_path / "first"))
    rows = scored_df.collect()
    assert {row[:3]: row.held_out for row in rows} == {
        message: message[:2] in held_out_ids for message in tables.suspicious
    }
    assert_consistent_per_text(rows, "probability")

    relabeled = [
        (*row[:3], "CLEAN", row[4]) if row[1:3] in held_out_ids else row
        for row in inputs["reviews"]
    ]
    assert_same_rows(
        match_calibration(
            spark, make_source(tmp_path / "a", **inputs | {"reviews": relabeled})
        ),
        scored_df,
    )
    source_without_reviews = make_source(tmp_path / "b", **inputs | {"reviews": []})
    assert_same_rows(
        match_calibration(
            spark, source_without_reviews, model=f"{tmp_path}/first/model"
        ),
        scored_df,
    )


@pytest.mark.parametrize("verdicts", [[], ["CLEAN"], ["SHOW"]])
def test_calibration_returns_valid_probabilities_with_zero_or_one_verdict(
    spark, tmp_path, verdicts
):
    messages = [
        ("u", "old", "live show", None, day(1)),
        ("u", "new", "free lunch", None, day(9)),
    ]
    reviews = [(1, "u", "old", verdict, at(0)) for verdict in verdicts]
    source = make_source(
        tmp_path, **SHOW_AND_COUPON | {"messages": messages}, reviews=reviews
    )
    assert [
        0 <= row.probability <= 1 for row in match_calibration(spark, source).collect()
    ] == [True, True]


def test_calibration_beats_base_rate_on_held_out_verdicts_and_reports_metrics(
    spark, data_dir, tmp_path
):
    source = str(data_dir / "sf0.1")
    verdicts = ReferenceTables(source).verdicts
    reviewed = [
        row
        for row in match_calibration(spark, source, str(tmp_path / "out")).collect()
        if row[:2] in verdicts
    ]
    is_abuse = np.array([verdicts[row[:2]] != "CLEAN" for row in reviewed])
    held_out = np.array([row.held_out for row in reviewed])
    probability = np.array([row.probability for row in reviewed])
    brier_score = np.mean((probability - is_abuse)[held_out] ** 2)
    baseline = np.mean((is_abuse[~held_out].mean() - is_abuse[held_out]) ** 2)

    assert held_out.sum() >= 500
    assert brier_score <= 0.9 * baseline
    report = spark.read.parquet(f"{tmp_path}/out/report").first()
    assert (report.n_held_out, report.error, report.baseline_error) == pytest.approx(
        (held_out.sum(), brier_score, baseline)
    )


def check_clusters(rows: list, tables: ReferenceTables) -> None:
    assert_consistent_per_text(rows, "cluster_id")
    points = np.array([direction(row.words, tables.vectors) for row in rows])
    cluster_ids, assignments, sizes = np.unique(
        [row.cluster_id for row in rows], return_inverse=True, return_counts=True
    )
    centroids = np.array(
        [
            points[assignments == cluster].mean(axis=0)
            for cluster in range(len(cluster_ids))
        ]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), assignments]

    assert set(cluster_ids) <= set(range(20))
    assert len(cluster_ids) >= 15 or len(np.unique(points, axis=0)) < 100
    assert [row.cluster_size for row in rows] == list(sizes[assignments])
    assert [row.distance for row in rows] == pytest.approx(assigned_distances, abs=1e-6)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.95


def test_clusters_contain_exactly_the_unmatched_messages(spark, awkward):
    tables = ReferenceTables(awkward)

    def is_unmatched_with_vector(words: str) -> bool:
        match = tables.best_match(words)
        return (match is None or round(match.sim, 6) < 0.5) and direction(
            words, tables.vectors
        ) is not None

    rows = unmatched_message_clusters(spark, awkward).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        row for row in tables.suspicious if is_unmatched_with_vector(row[2])
    )
    check_clusters(rows, tables)


def test_clustering_converges_on_sample_tables(spark, data_dir):
    source = str(data_dir / "sf0.01")
    check_clusters(
        unmatched_message_clusters(spark, source).collect(), ReferenceTables(source)
    )


def test_single_unmatched_message_forms_singleton_cluster(spark, tmp_path):
    source = make_source(
        tmp_path, **SHOW_AND_COUPON, pretrained_vectors=[("lunch", [1.0] * 32)]
    )
    assert_same_rows(
        unmatched_message_clusters(spark, source),
        [("u3", "m4", "free lunch", 0, 0.0, 1)],
    )
