"""Near-duplicate detection with SimHash and a meet-in-the-middle search.

Two fingerprints are within a given Hamming distance if and only if their Hamming balls of half that radius intersect.
Each distinct fingerprint emits every variant in its ball, and fingerprints that share a variant are linked. The ball
size (65 for distance 2) bounds the distinct fingerprints per variant, so heavily duplicated texts create no hot keys.
"""

from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
)

from chatsieve.llm.batches import map_text_column
from chatsieve.llm.documents import (
    identity,
    select_one_per_identity,
    exclude_by_identity,
)
from chatsieve.llm.numbering import lookup_literal
from chatsieve.operators.components import connected_components
from chatsieve.operators.side_table import SideTable
from chatsieve.operators.skew import SaltedJoin
from chatsieve.sources.workspace import checkpoint, checkpoint_with_count

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_BITS = 64
_SHINGLES_PER_BATCH = 1 << 15


def _compute_fingerprints(shingle_words: int, texts: list[bytes]) -> pa.Array:
    bit_counts = np.zeros((len(texts), _BITS), np.int64)
    n_shingles = np.zeros((len(texts), 1), np.int64)
    for row, text in enumerate(texts):
        words = text.lower().split()
        shifted = (
            islice(words, start, None)
            for start in range(min(shingle_words, len(words)))
        )
        hashes = map(
            xxhash.xxh64_digest,
            map(b" ".join, zip(*shifted, strict=False)),
            repeat(HASH_SEED),
        )
        while digests := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
            bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, _BITS)
            bit_counts[row] += bits.sum(axis=0, dtype=np.uint16)
            n_shingles[row] += len(bits)
    return pa.array(
        np.packbits(2 * bit_counts > n_shingles).view(">i8").astype(np.int64)
    )


def simhash(text: Column | str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash: a bit is 1 if it is set in more than half of the word shingles' XXH64 hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. Every occurrence of a shingle counts. A text shorter than
    `shingle_words` words forms a single shingle. A null text or one without words has fingerprint 0.
    """
    return map_text_column(
        partial(_compute_fingerprints, shingle_words), "BIGINT", text
    )


def _hamming_ball_masks(radius: int) -> list[int]:
    """Return all signed 64-bit masks with at most `radius` bits set, in ascending popcount order."""
    masks = (
        sum(1 << bit for bit in bits)
        for size in range(radius + 1)
        for bits in combinations(range(_BITS), size)
    )
    return np.fromiter(masks, np.uint64).view(np.int64).tolist()


def find_fingerprint_links(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return verified (`hub`, `fingerprint`) edges connecting all distinct fingerprints within `max_distance` bits.

    Fingerprints that share a variant are linked to the one nearest to it (the hub) rather than pairwise. This
    preserves connectivity: if two are within `max_distance` via the variant, both are within that distance of the hub.
    """
    masks = _hamming_ball_masks((max_distance + 1) // 2)
    mask = lookup_literal(masks, col("flip"))
    flips_df = fingerprints.select(
        "fingerprint", explode(sequence(lit(0), lit(len(masks) - 1))).alias("flip")
    )
    variants_df = flips_df.select(
        col("fingerprint").bitwiseXOR(mask).alias("variant"), "flip"
    )
    collisions_df = variants_df.withColumn(
        "nearest", F.min("flip").over(Window.partitionBy("variant"))
    ).where("nearest <> flip")
    candidates_df = collisions_df.select(
        col("variant").bitwiseXOR(lookup_literal(masks, col("nearest"))).alias("hub"),
        col("variant").bitwiseXOR(mask).alias("fingerprint"),
    )
    return candidates_df.distinct().where(
        bit_count(col("hub").bitwiseXOR(col("fingerprint"))) <= max_distance
    )


def _with_group_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `identity`, `fingerprint` and `leader` (the smallest identity in its group)."""
    hashed_df, n_rows = checkpoint_with_count(
        docs.select(identity(), simhash("text", shingle_words).alias("fingerprint"))
    )
    # Checkpoint with the full shuffle partition count, because the next step explodes each row into its Hamming ball.
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct_df = hashed_df.groupBy("fingerprint").agg(
        F.min("identity").alias("leader"), count("*").alias("n_copies")
    )
    distinct_df = checkpoint(distinct_df.repartition(n_partitions, "fingerprint"))

    components_df = connected_components(
        find_fingerprint_links(distinct_df, max_distance)
    ).toDF("fingerprint", "component")
    linked_df, n_linked = checkpoint_with_count(
        distinct_df.join(components_df, "fingerprint")
    )
    component_reps_df = linked_df.groupBy("component").agg(
        F.min("leader").alias("head")
    )
    linked_reps_df = SaltedJoin(
        linked_df.select("fingerprint", "component"), ["component"], n_linked
    ).join(component_reps_df)
    duplicates_df = distinct_df.join(linked_reps_df, "fingerprint", "left").where(
        "n_copies > 1 OR head IS NOT NULL"
    )
    # Checkpoint so that the join reshuffles both sides and Spark can split partitions still skewed after salting.
    representatives_df = checkpoint(
        duplicates_df.selectExpr("fingerprint", "coalesce(head, leader) AS leader")
    )
    joined_df = SaltedJoin(hashed_df, ["fingerprint"], n_rows).join(
        representatives_df, "left"
    )
    return joined_df.withColumn("leader", coalesce("leader", "identity"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest `doc_id` in its connected component).

    Texts without words share fingerprint 0 and are linked like any others. Duplicate rows are preserved.
    `component_id` is null only if all ids in the group are. Other columns are ignored; empty input returns no rows.
    """
    groups_df = _with_group_representatives(docs, shingle_words, max_distance)
    return groups_df.select(
        "identity.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to exactly one row per group from `find_near_duplicate_groups`, preserving all columns.

    The row with the smallest id is kept, with ties broken by the smallest text hash.
    """
    groups_df = _with_group_representatives(docs, shingle_words, max_distance)
    counts_df = groups_df.groupBy(
        "identity", (col("identity") == col("leader")).alias("leads")
    ).count()
    duplicates = SideTable.of(counts_df.where("NOT leads OR count > 1").drop("count"))
    unique_df = exclude_by_identity(docs, duplicates)
    duplicated_reps = duplicates.where("leads")
    return (
        unique_df
        if duplicated_reps.rows.isEmpty()
        else unique_df.union(select_one_per_identity(docs, duplicated_reps))
    )
