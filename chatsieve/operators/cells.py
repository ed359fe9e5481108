"""Approximate nearest neighbour search (IVF): cluster exemplars into cells and probe each message's nearest cells."""

from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    desc,
    explode,
    posexplode,
    sort_array,
    xxhash64,
)

from chatsieve.functions import dense
from chatsieve.functions.barrier import with_pushdown_barrier
from chatsieve.functions.vectors import cosine, dot, is_nonzero, vector_sum
from chatsieve.operators.ranking import top_k_rows_per_group
from chatsieve.operators.side_table import SideTable
from chatsieve.operators.skew import SaltedJoin
from chatsieve.operators.word_vectors import WordVectors
from chatsieve.sources.schemas import MESSAGE_KEY
from chatsieve.sources.workspace import checkpoint

_KMEANS_ITERATIONS = 4
_MIN_PROBES = 8


def _assign_nearest_cells(
    df: DataFrame, centroids: np.ndarray, n_cells: int
) -> DataFrame:
    """Explode each row into one row per `cell`, for the `n_cells` centroids nearest to its `vector`."""

    @arrow_udf("ARRAY<BIGINT>")
    def find_nearest_cells(vectors: pa.Array) -> pa.Array:
        nearest = dense.top_k_columns(
            dense.as_matrix(vectors, centroids.shape[1]) @ centroids.T, n_cells
        )
        return dense.as_list_array(
            pa.array(nearest.ravel()), np.full(len(vectors), n_cells)
        )

    return df.withColumn("cell", explode(find_nearest_cells("vector")))


def _fit_centroids(exemplars: SideTable, dimension: int) -> np.ndarray:
    """Run spherical k-means over all exemplars and return the centroids of the non-empty cells."""

    def collect_unit_vectors(df: DataFrame) -> np.ndarray:
        return dense.normalize_rows(
            dense.as_matrix(df.toArrow().sort_by("cell")["vector"], dimension)
        )

    with_norms = exemplars.rows.withColumn(
        "length", with_pushdown_barrier(F.sqrt(dot("vector", "vector")))
    )
    unit_vectors = checkpoint(
        with_norms.selectExpr("transform(vector, value -> value / length) AS vector")
    )
    seeds = (
        unit_vectors.withColumn("cell", xxhash64("vector"))
        .orderBy("cell")
        .limit(ceil(2 * sqrt(exemplars.n_rows)))
    )
    centroids = collect_unit_vectors(seeds)
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _assign_nearest_cells(unit_vectors, centroids, 1)
        centroids = collect_unit_vectors(
            assignments.groupBy("cell").agg(vector_sum("vector").alias("vector"))
        )
    non_empty_cells = (
        _assign_nearest_cells(unit_vectors, centroids, 1).select("cell").distinct()
    )
    return centroids[sorted(cell for (cell,) in non_empty_cells.collect())]


@dataclass(frozen=True)
class _IvfSearch:
    """Finds the top `k` exemplars for each message within its `n_probes` nearest cells."""

    exemplars: SideTable
    vectors: WordVectors
    centres: np.ndarray
    n_probes: int
    k: int

    def in_tasks(self, messages: DataFrame) -> DataFrame:
        """Search a broadcast index: each batch of messages probes one cell at a time, keeping a running top k."""
        broadcast_vectors = self.vectors.shared
        centroids = self.centres
        n_probes = self.n_probes
        k = self.k
        table = self.exemplars.to_arrow("exemplar_id", "vector")
        ids = table["exemplar_id"].to_numpy()
        exemplar_vectors = dense.normalize_rows(
            dense.as_matrix(table["vector"], self.vectors.dimension)
        )
        assignments = (exemplar_vectors @ centroids.T).argmax(axis=1)
        cells = [
            (ids[assignments == cell], exemplar_vectors[assignments == cell])
            for cell in range(len(centroids))
        ]
        broadcast_cells = messages.sparkSession.sparkContext.broadcast(cells)

        @arrow_udf("ARRAY<STRUCT<sim: DOUBLE, exemplar_id: BIGINT>>")
        def search(words: pa.Array) -> pa.Array:
            sums, _ = dense.sum_token_vectors(words, *broadcast_vectors.value)
            queries = dense.normalize_rows(sums[sums.any(axis=1)])
            probe_mask = np.zeros((len(centroids), len(queries)), bool)
            np.put_along_axis(
                probe_mask.T,
                dense.top_k_columns(queries @ centroids.T, n_probes),
                True,
                axis=1,
            )
            best_sims = np.full((len(queries), k), -np.inf)
            best_ids = np.zeros((len(queries), k), np.int64)
            for query_indices, (member_ids, member_vectors) in zip(
                map(np.flatnonzero, probe_mask), broadcast_cells.value, strict=True
            ):
                sims = np.hstack(
                    [
                        best_sims[query_indices],
                        queries[query_indices] @ member_vectors.T,
                    ]
                )
                candidate_ids = np.hstack(
                    [
                        best_ids[query_indices],
                        np.tile(member_ids, (len(query_indices), 1)),
                    ]
                )
                top_indices = dense.top_k_columns(sims, k)
                best_sims[query_indices] = np.take_along_axis(sims, top_indices, axis=1)
                best_ids[query_indices] = np.take_along_axis(
                    candidate_ids, top_indices, axis=1
                )
            fields = [best_sims.ravel().clip(-1, 1), best_ids.ravel()]
            return dense.as_list_array(
                pa.StructArray.from_arrays(fields, ["sim", "exemplar_id"]),
                k * sums.any(axis=1),
            )

        ranked_matches = posexplode(sort_array(search("words"), asc=False)).alias(
            "position", "found"
        )
        return messages.select("*", ranked_matches).selectExpr(
            *MESSAGE_KEY, "found.*", "position + 1 AS match_rank"
        )

    def by_join(self, messages: DataFrame) -> DataFrame:
        """Search by joining messages to exemplars on `cell`, broadcasting only the centroids."""
        assignments = _assign_nearest_cells(self.exemplars.rows, self.centres, 1)
        cell_members = assignments.selectExpr("cell", "exemplar_id", "vector AS member")
        embedded = checkpoint(self.vectors.embed(messages).where(is_nonzero()))
        probes = _assign_nearest_cells(embedded, self.centres, self.n_probes)
        pairs = SaltedJoin(probes, ["cell"]).join(cell_members)
        scored = pairs.select(
            *MESSAGE_KEY, "exemplar_id", cosine("vector", "member").alias("sim")
        )
        return top_k_rows_per_group(
            scored, self.k, MESSAGE_KEY, [desc("sim"), "exemplar_id"], "match_rank"
        )


def find_nearest_exemplars(
    messages: DataFrame,
    exemplars: SideTable,
    vectors: WordVectors,
    k: int,
    probe_fraction: float,
) -> DataFrame:
    """Find the approximate `k` nearest exemplars for each message with a non-zero vector.

    Returns `exemplar_id`, the exact `sim` and `match_rank` for each match. Each message probes the nearest
    `probe_fraction` of the cells. The messages must be distinct, and there must be at least one exemplar.
    """
    k = min(k, exemplars.n_rows)
    centroids = _fit_centroids(exemplars, vectors.dimension)
    # No cell is empty, so probing k cells always yields at least k exemplars.
    n_probes = min(
        len(centroids), max(k, _MIN_PROBES, ceil(probe_fraction * len(centroids)))
    )
    search = _IvfSearch(exemplars, vectors, centroids, n_probes, k)
    return (
        search.in_tasks(messages)
        if exemplars.small and vectors.table.small
        else search.by_join(messages)
    )
