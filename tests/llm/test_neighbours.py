from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from chatsieve.llm import queries
from chatsieve.llm.kd_tree import PointIndex
from chatsieve.llm.neighbours import ProjectionIndex, chi_square_quantile
from tests.llm.support import get_physical_plan


def embeddings(spark, rows):
    data = [
        (vec_id, vector if vector is None else list(vector), "extra", "extra")
        for vec_id, vector in rows
    ]
    return spark.createDataFrame(
        data, "vec_id BIGINT, embedding ARRAY<DOUBLE>, cell STRING, score STRING"
    )


def compute_recall(result_df, vectors: np.ndarray) -> float:
    """Validate the ranks and scores, then return recall@10. Vector IDs are row indices into `vectors`."""
    rows_by_query, n_hits = defaultdict(list), 0
    for row in sorted(result_df.collect()):
        rows_by_query[row.query_id].append(row)
    assert list(rows_by_query) == list(range(0, len(vectors), 100))
    for query_id, rows in rows_by_query.items():
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        assert [row.rank for row in rows] == list(range(1, 11))
        assert rows == sorted(rows, key=lambda row: (row.score, row.vec_id))
        assert [row.score for row in rows] == pytest.approx(
            [distances[row.vec_id] for row in rows], rel=1e-12
        )
        n_hits += len(
            {row.vec_id for row in rows}
            & set(np.argsort(distances, kind="stable")[:10])
        )
    return n_hits / (10 * len(rows_by_query))


def test_recall_on_sample_embeddings(spark, data_dir):
    table = pq.read_table(data_dir / "sf0.1" / "embeddings.parquet").sort_by("vec_id")
    result_df = queries.nearest_neighbours(spark, str(data_dir / "sf0.1"))
    assert compute_recall(result_df, np.array(table["embedding"].to_pylist())) >= 0.97
    assert "Join" not in get_physical_plan(result_df)


def test_recall_on_clustered_and_skewed_embeddings(spark):
    rng = np.random.default_rng(1)
    vectors = 10 * rng.normal(size=(30, 24))[rng.integers(30, size=6000)] + rng.normal(
        size=(6000, 24)
    )
    vectors[::3] = vectors[0]
    df = embeddings(spark, enumerate(vectors.tolist()))
    result_df = ProjectionIndex(df, block_rows=200, sample_rows=1000).search(
        df.where("vec_id % 100 = 0")
    )
    assert compute_recall(result_df, vectors) >= 0.97
    assert [
        row.vec_id for row in sorted(result_df.where("query_id = 300").collect())
    ] == list(range(0, 30, 3))


def test_kd_tree_yields_each_point_once_in_distance_order():
    points = np.random.default_rng(2).integers(5, size=(3000, 4)).astype(float)
    batches = list(PointIndex(points, leaf_size=16).nearest_first(points[0] + 0.3))
    order = np.concatenate([ids for _, ids in batches])
    distances = np.linalg.norm(points - (points[0] + 0.3), axis=1)
    assert sorted(order) == list(range(3000)) and (np.diff(distances[order]) >= 0).all()
    assert [min_distance for min_distance, _ in batches] == [
        distances[ids[0]] for _, ids in batches
    ]


@pytest.mark.parametrize(
    "probability, degrees, value",
    [(0.95, 1, 3.8415), (0.99, 8, 20.0902), (0.5, 30, 29.336)],
)
def test_chi_square_quantile_matches_reference_values(probability, degrees, value):
    assert chi_square_quantile(probability, degrees) == pytest.approx(value, abs=1e-3)


def test_handles_edge_case_rows(spark):
    valid = [
        (0, [1.0, 0.0]),
        (5, [4.0, 4.0]),
        (5, [4.0, 4.0]),
        (5, [9.0, 9.0]),
        (2, [4.0, -4.0]),
        (7, [1.0, 0.0]),
    ]
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [-float("inf"), 1.0],
        [1.0, 0.0, 0.0],
    ]
    df = embeddings(
        spark,
        [
            *valid,
            (None, [1.0, 0.1]),
            *((100 * i, vector) for i, vector in enumerate(invalid, 1)),
        ],
    )
    index = ProjectionIndex(df)
    assert sorted(index.search(df.where("vec_id % 100 = 0")).collect()) == [
        (0, 1, 7, 0),
        (0, 2, 2, 5),
        (0, 3, 5, 5),
    ]
    assert index.search(df.limit(0)).collect() == []
    assert ProjectionIndex(df.limit(0)).search(df).collect() == []
