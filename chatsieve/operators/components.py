"""Connected components by iterative graph contraction."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, xxhash64

from chatsieve.operators.skew import SaltedJoin
from chatsieve.sources.workspace import checkpoint_with_count


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct edges in both directions as `node` and `other`, excluding self-loops."""
    both_directions = (
        "inline(array(struct(node, other), struct(other AS node, node AS other)))"
    )
    return (
        edges.toDF("node", "other")
        .where("node <> other")
        .selectExpr(both_directions)
        .distinct()
    )


def _merges(edges: DataFrame, order: int) -> DataFrame:
    """Map each `node` to its representative, `merged`.

    The representative has the lowest hash among the node and its neighbours. `order` seeds the hash.
    """
    endpoints = (
        struct(xxhash64(lit(order), column), col(column).alias("name"))
        for column in ("node", "other")
    )
    return edges.groupBy("node").agg(F.min(least(*endpoints))["name"].alias("merged"))


def _contract_edges(edges: DataFrame, n_edges: int, merges: DataFrame) -> DataFrame:
    """Contract the graph by replacing both endpoints of each edge with their representatives."""
    # The edges are symmetric, so both endpoint columns have the same hot keys.
    salted_join = SaltedJoin(edges, ["node"], n_edges)
    partly_relabelled = salted_join.join(
        merges, rows=edges.where("node < other")
    ).selectExpr("other AS node", "merged AS other")
    return _symmetrize_edges(
        salted_join.join(merges, rows=partly_relabelled).select("merged", "other")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each `node` of a two-column edge list a `component`, identified by one of its members.

    In each iteration, every node picks the lowest-hash node among itself and its neighbours as its
    representative, and nodes with the same representative merge. The hash seed changes every two iterations:
    a fixed seed collapses a star of any size in two iterations, and a new seed shortens a path to about a
    third. The edge count therefore shrinks geometrically, and the number of iterations is logarithmic in
    the length of the longest path.
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020.)
    """
    edges, n_edges = checkpoint_with_count(_symmetrize_edges(edges))
    merge_history = []
    for iteration in count():
        merges, n_nodes = checkpoint_with_count(_merges(edges, order=iteration // 2))
        merge_history.append((merges, n_nodes))
        edges, n_edges = checkpoint_with_count(_contract_edges(edges, n_edges, merges))
        if not n_edges:
            break

    # Propagate component ids from the last iteration to the first, so only the final join has a row for every node.
    components = merge_history.pop()[0].toDF("node", "component")
    for merges, n_nodes in reversed(merge_history):
        joined = SaltedJoin(merges, ["merged"], n_nodes).join(
            components.toDF("merged", "component"), "left"
        )
        components = joined.select(
            "node", coalesce("component", "merged").alias("component")
        )
    return components
