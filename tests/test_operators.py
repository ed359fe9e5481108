"""Unit tests for the shared operators."""

from random import Random
from threading import Barrier

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import collect_list, sort_array, spark_partition_id

from chatsieve.operators.components import connected_components
from chatsieve.operators.concurrency import run_concurrently
from chatsieve.operators.nearest import nearest_words
from chatsieve.operators.side_table import SideTable
from chatsieve.operators.skew import SaltedJoin
from chatsieve.operators.word_list import (
    MAX_INLINE_WORD_BYTES,
    MAX_INLINE_WORDS,
    WordList,
)
from chatsieve.session import settings
from tests.samples import EDGE_CASE_WORDS
from tests.support import assert_same_rows


def table(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows are duplicates of one hot key, and a lookup table of even keys."""
    skewed_df = spark.range(12_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    return skewed_df, spark.range(0, 12_000, 2).selectExpr(
        "id AS key", "-id AS partner"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.usefixtures("keys_are_hot")
def test_salted_join_matches_unsalted_join(skewed, how):
    skewed_df, lookup_df = skewed
    salted = SaltedJoin(skewed_df, ["key"])
    assert len(salted.salts) == 1
    assert_same_rows(salted.join(lookup_df, how), skewed_df.join(lookup_df, "key", how))


@pytest.mark.usefixtures("keys_are_hot")
def test_salted_join_distributes_hot_key_across_partitions(spark, skewed):
    skewed_df, lookup_df = skewed

    def get_max_partition_fraction(joined_df) -> float:
        return (
            max(
                row["count"]
                for row in joined_df.groupBy(spark_partition_id()).count().collect()
            )
            / 12_000
        )

    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        assert (
            get_max_partition_fraction(skewed_df.join(lookup_df, "key", "left")) > 1 / 3
        )
        assert (
            get_max_partition_fraction(
                SaltedJoin(skewed_df, ["key"]).join(lookup_df, "left")
            )
            < 1 / 8
        )


def test_side_table_limit_uses_byte_size_not_row_count(spark):
    df = spark.sql(
        "SELECT array(named_struct('text', repeat('x', 5000), 'values', array(1D, 2D))) AS nested"
    )
    assert SideTable.of(df, limit=6000).small
    large_table = SideTable.of(df, limit=5000)
    assert (large_table.n_rows, large_table.small) == (1, False)
    with pytest.raises(ValueError, match="measured as small"):
        large_table.to_arrow("nested")


@pytest.mark.parametrize(
    "long_words", [[], ["x" * (MAX_INLINE_WORD_BYTES + 1)]], ids=["inline", "joined"]
)
def test_word_list_matches_words_literally(spark, long_words):
    words = [*EDGE_CASE_WORDS, "')--", "\\", "\0", "%", *long_words]
    word_list = WordList(table(spark, word=words))
    assert word_list.inline == (not long_words)
    texts_df = table(
        spark, words=[" ".join([*words, "unlisted", "", words[0]]), "CASE x"]
    )
    matches = word_list.find(texts_df, "found").select(sort_array("found")).collect()
    assert sorted(row[0] for row in matches) == [[], sorted([*words, words[0]])]


def test_large_word_list_is_not_inlined(spark):
    assert not WordList(
        spark.range(MAX_INLINE_WORDS + 1).selectExpr("string(id) AS word")
    ).inline


def test_connected_components_of_long_chain_large_star_and_pair(spark):
    chain = Random(0).sample(range(300), 300)
    star = range(1000, 3000)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((1500, leaf) for leaf in star),
        (-1, -2),
        (-2, -1),
        (9999, 9999),
    ]
    src_nodes, dst_nodes = zip(*edges, strict=True)
    components_df = connected_components(table(spark, end=src_nodes, other=dst_nodes))
    members = (
        components_df.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .collect()
    )
    assert sorted(row[1] for row in members) == [[-2, -1], sorted(chain), list(star)]


def test_nearest_words_matches_brute_force_across_blocks(spark):
    rng = np.random.default_rng(0)
    queries = {f"w{i}": rng.normal(size=4) for i in range(7)}
    # Each pair of candidates shares a vector, so ties span block boundaries.
    candidates = {
        f"c{i:02}{suffix}": vec
        for i, vec in enumerate(rng.normal(size=(20, 4)))
        for suffix in "ab"
    }
    expected = []
    for word, query in queries.items():
        sims = {
            name: query @ vec / np.sqrt((query @ query) * (vec @ vec))
            for name, vec in candidates.items()
        }
        nearest = sorted(sims, key=lambda name: (-round(sims[name], 6), name))[:3]
        expected += [
            (word, rank, name, sims[name]) for rank, name in enumerate(nearest, 1)
        ]

    left_df, right_df = (
        table(spark, word=list(side), vector=list(side.values()))
        for side in (queries, candidates)
    )
    assert_same_rows(nearest_words(left_df, right_df, 3, block_rows=4), expected)


def test_steps_run_concurrently_and_inherit_local_properties(spark):
    barrier = Barrier(2, timeout=30)
    sc = spark.sparkContext

    def run_step(name: str) -> tuple[str, str]:
        barrier.wait()
        return name, sc.getLocalProperty("team")

    sc.setLocalProperty("team", "moderation")
    try:
        assert run_concurrently(
            spark, lambda: run_step("a"), lambda: run_step("b")
        ) == (("a", "moderation"), ("b", "moderation"))
    finally:
        sc.setLocalProperty("team", None)
