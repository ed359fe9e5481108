"""Approximate nearest neighbour search using Gaussian random projections, a kd-tree and a chi-square stopping test.

The Gaussian is 2-stable: under m projections, a squared distance d^2 becomes d^2 times a chi-square variable with m
degrees of freedom. Candidates are visited in ascending projected distance and verified against the original vectors.
The search stops once anything closer than the k-th best would have been found with the chosen confidence
(Sun et al., "SRS", 2014).

The top levels of the tree partition the table into cells. Cells are searched in blocks of bounded size, each with its
own subtree. A query first probes a block in its own cell, then only the cells that the stopping test cannot prune.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, groupby, pairwise
from math import ceil, exp, lgamma, log, sqrt
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    exists,
    explode,
    explode_outer,
    forall,
    get,
    inline,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    xxhash64,
)

from chatsieve.functions.dense import as_matrix
from chatsieve.llm.kd_tree import KdTree, PointIndex
from chatsieve.llm.numbering import lookup_literal, totals
from chatsieve.sources.workspace import checkpoint

_MIN_BLOCK_ROWS = 256
_SAMPLE_ROWS_PER_CELL = 16

_NEIGHBOURS_TYPE = pa.list_(pa.struct({"vec_id": pa.int64(), "score": pa.float64()}))
_RESULT_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, found ARRAY<STRUCT<vec_id BIGINT, score DOUBLE>>"


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile by bisection on the incomplete gamma function's series expansion."""
    low, high = 0.0, 4.0 * dof + 100
    for _ in range(60):
        half_mid = (low + high) / 4
        shapes = (dof / 2 + term for term in range(4 * dof + 200))
        cdf = sum(
            exp(shape * log(half_mid) - half_mid - lgamma(shape + 1))
            for shape in shapes
        )
        low, high = (2 * half_mid, high) if cdf < probability else (low, 2 * half_mid)
    return high


class _BlockIndex:
    """The vectors of one block, indexed by their projections."""

    def __init__(self, rows: pa.Table, directions: np.ndarray):
        self._ids = np.asarray(rows["vec_id"])
        self._vectors = as_matrix(rows["embedding"], len(directions))
        self._directions, self._index = directions, PointIndex(
            self._vectors @ directions
        )

    def search(
        self, query_id: int, query: np.ndarray, bound: float, k: int, stretch: float
    ) -> list[tuple[int, float]]:
        """Return up to `k` (id, distance) pairs with a distance of at most `bound`."""
        ids = np.empty(0, np.int64)
        distances = np.empty(0)
        for projected_distance, rows in self._index.nearest_first(
            query @ self._directions
        ):
            # Allow for floating-point error: the projections of equal vectors may differ in their last digits.
            if projected_distance > stretch * bound + 1e-12 * np.abs(query).max():
                break
            exact_distances = np.sqrt(
                np.square(self._vectors[rows] - query).sum(axis=1)
            )
            if (
                mask := (exact_distances <= bound) & (self._ids[rows] != query_id)
            ).any():
                ids = np.append(ids, self._ids[rows[mask]])
                distances = np.append(distances, exact_distances[mask])
                order = np.lexsort((ids, distances))
                top_k = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
                ids, distances = ids[top_k], distances[top_k]
                bound = distances[-1] if len(top_k) == k else bound
        return list(zip(ids.tolist(), distances.tolist(), strict=True))


def _split_by_turn(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split each batch into runs of consecutive rows with the same `turn`."""
    for batch in batches:
        turns = np.asarray(batch["turn"])
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(turns)) + 1), len(turns)]
        ):
            yield turns[start], batch[start:end]


def _search_blocks(
    directions: np.ndarray, k: int, stretch: float, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    """Index block b's vectors (`turn` 2b) in memory, then stream its queries (`turn` 2b + 1) without buffering."""
    block, query_turn = None, None
    for turn, runs in groupby(_split_by_turn(batches), itemgetter(0)):
        if turn % 2 == 0:
            block, query_turn = (
                _BlockIndex(
                    pa.Table.from_batches([rows for _, rows in runs]), directions
                ),
                turn + 1,
            )
            continue
        for _, rows in runs:
            vectors = as_matrix(rows["embedding"], len(directions))
            queries = zip(
                rows["vec_id"].to_pylist(),
                vectors,
                rows["bound"].to_pylist(),
                strict=True,
            )
            neighbours = [
                block.search(*query, k, stretch) if turn == query_turn else []
                for query in queries
            ]
            columns = [
                rows["vec_id"],
                rows["embedding"].cast(pa.list_(pa.float64())),
                pa.array(neighbours, _NEIGHBOURS_TYPE),
            ]
            yield pa.record_batch(columns, ["vec_id", "embedding", "found"])


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    # NaN and null both fail the finiteness check: Spark sorts NaN above infinity.
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    )
    return rows.where(is_valid).select(col("vec_id").cast("long"), "embedding")


class ProjectionIndex:
    """An index over `vec_id` and `embedding` for Euclidean distance search. Other columns are ignored.

    Query and candidate rows are dropped if the id is null, or if the vector is null, is all zeros, has non-finite
    values or does not match the table's most common dimension. Only the cell boundaries are fitted on a sample, of
    at most `sample_rows`. Cells larger than `block_rows`, such as those skewed by duplicate vectors, are split by id.
    """

    def __init__(
        self,
        vectors: DataFrame,
        *,
        n_projections: int = 8,
        block_rows: int = 32_768,
        sample_rows: int = 65_536,
        seed: int = 0,
    ):
        self._width = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        dimension_counts = (
            _filter_valid_vectors(vectors)
            .groupBy(F.size("embedding").alias("dimension"))
            .count()
        )
        self._dimension, n_rows = dimension_counts.orderBy(
            desc("count"), "dimension"
        ).first() or (1, 0)
        self._directions = np.random.default_rng(seed).standard_normal(
            (self._dimension, n_projections)
        )
        block_rows = min(block_rows, max(_MIN_BLOCK_ROWS, n_rows / self._width))

        rows = self._comparable(vectors)
        sample_df = rows.where(
            pmod(xxhash64("vec_id"), max(ceil(n_rows / sample_rows), 1)) == 0
        )
        sample_df = sample_df.select(
            F.hash("vec_id").alias("lot"), self._projected().alias("point")
        )
        sample = as_matrix(
            sample_df.orderBy("lot").limit(sample_rows).toArrow()["point"],
            n_projections,
        )
        self._top = KdTree(
            sample, min(n_rows / block_rows, len(sample) / _SAMPLE_ROWS_PER_CELL)
        )

        self._rows = checkpoint(rows.withColumn("cell", self._home_cell()))
        cell_sizes = totals(self._rows, col("cell"), self._top.n_leaves)
        self._first_blocks = list(
            accumulate(
                (max(ceil(size / block_rows), 1) for size in cell_sizes), initial=0
            )
        )

    def _comparable(self, rows: DataFrame) -> DataFrame:
        return _filter_valid_vectors(rows).where(F.size("embedding") == self._dimension)

    def _projected(self) -> Column:
        directions = self._directions

        @arrow_udf("ARRAY<DOUBLE>")
        def project(vectors: pa.Array) -> pa.Array:
            return pa.array(
                list(as_matrix(vectors, len(directions)) @ directions),
                pa.list_(pa.float64()),
            )

        return project("embedding")

    def _home_cell(self) -> Column:
        directions, tree = self._directions, self._top

        @arrow_udf("INT")
        def assign_cell(vectors: pa.Array) -> pa.Array:
            return pa.array(
                tree.leaves_of(as_matrix(vectors, len(directions)) @ directions),
                pa.int32(),
            )

        return assign_cell("embedding")

    def _cells_within(self, radius: Column) -> Column:
        directions, tree = self._directions, self._top

        @arrow_udf("ARRAY<INT>")
        def find_cells_in_radius(vectors: pa.Array, radii: pa.Array) -> pa.Array:
            points = as_matrix(vectors, len(directions)) @ directions
            queries = zip(
                points,
                np.asarray(radii) + 1e-12 * np.abs(points).max(axis=1),
                strict=True,
            )
            cells = [
                np.flatnonzero(tree.leaf_distances(point) <= bound).astype(np.int32)
                for point, bound in queries
            ]
            return pa.array(cells, pa.list_(pa.int32()))

        return find_cells_in_radius("embedding", radius)

    def _blocks_of(self, cell: Column) -> tuple[Column, Column]:
        """Return the cell's block ids as a half-open range [start, end)."""
        return lookup_literal(self._first_blocks, cell), lookup_literal(
            self._first_blocks, cell + 1
        )

    def _home_block(self, cell: Column) -> Column:
        start, end = self._blocks_of(cell)
        return start + pmod(xxhash64("vec_id"), end - start)

    def _visit(self, queries: DataFrame, k: int, stretch: float) -> DataFrame:
        """Search each query's `block` for neighbours within its distance `bound`, returning them in `found`."""
        turn = 2 * self._home_block(col("cell"))
        index_rows = self._rows.select(
            turn.alias("turn"), "vec_id", "embedding", lit(0.0).alias("bound")
        )
        query_rows = queries.select(
            2 * col("block") + 1, "vec_id", "embedding", "bound"
        )
        partitioned = index_rows.union(query_rows).repartition(
            self._width, shiftright("turn", 1)
        )
        search_partition = partial(_search_blocks, self._directions, k, stretch)
        return partitioned.sortWithinPartitions("turn", "vec_id").mapInArrow(
            search_partition, _RESULT_SCHEMA
        )

    def search(
        self, queries: DataFrame, k: int = 10, confidence: float = 0.99
    ) -> DataFrame:
        """Find the approximate `k` nearest neighbours of each query.

        Returns `query_id`, a one-based `rank`, `vec_id` and `score` (the exact distance). Each true neighbour is
        found with probability at least `confidence`. Ties are broken by the smaller id, and rows with the query's
        own id are excluded. Results are deduplicated by id, keeping the smallest distance. If there are fewer than
        `k` candidates, all are returned. An empty index or query table returns no rows.
        """
        stretch = sqrt(chi_square_quantile(confidence, self._directions.shape[1]))
        home_block = self._home_block(self._home_cell())
        unbounded = lit(float("inf"))
        initial_probes = self._comparable(queries).withColumns(
            {"block": home_block, "bound": unbounded}
        )
        initial_results = checkpoint(self._visit(initial_probes, k, stretch))

        bound = coalesce(get("found.score", k - 1), unbounded)
        start, end = self._blocks_of(col("cell"))
        expanded_probes = (
            initial_results.select(
                "vec_id", "embedding", bound.alias("bound"), home_block.alias("home")
            )
            .withColumn(
                "cell", explode_outer(self._cells_within(stretch * col("bound")))
            )
            .withColumn("block", explode(sequence(start, end - 1)))
        )
        expanded_results = self._visit(
            expanded_probes.where("block <> home"), k, stretch
        )

        candidates = initial_results.union(expanded_results).select(
            col("vec_id").alias("query_id"), inline("found")
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        deduplicated = candidates.groupBy("query_id", "vec_id").agg(
            F.min("score").alias("score")
        )
        return deduplicated.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).where(col("rank") <= k)
