"""Clustering of texts that are linked, directly or transitively, by weighted word overlap."""

from collections.abc import Callable
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from chatsieve.functions.overlap_links import (
    find_links_by_first_word,
    find_heavy_text_links,
)
from chatsieve.functions.scores import BOUND_MARGIN, overlap_similarity
from chatsieve.functions.text import distinct_tokens, explode_words
from chatsieve.operators.components import connected_components
from chatsieve.operators.lexical import with_unit_weight
from chatsieve.operators.side_table import SideTable
from chatsieve.operators.skew import get_shuffle_partitions
from chatsieve.operators.word_list import WordList
from chatsieve.sources.workspace import checkpoint_with_metrics, eager_shuffle_cleanup

# Each posting includes a suffix of its text, so texts above this weight are shuffled whole instead of once per word.
_HEAVY_TEXT = 128
# Approximate maximum number of words per tile. A task processes at most two tiles at a time.
_TILE_WORDS = 2_000_000

_WORD_LIST_COLUMNS = ("words", "weights", "listed")


def _profiles(texts: DataFrame, lexicon: WordList, weights: SideTable) -> DataFrame:
    """Return each text's `node`, `weight` and the `_WORD_LIST_COLUMNS` of its shared words, rarest first."""
    text_words = texts.select("text_id", explode_words(distinct_tokens()))
    counts = with_unit_weight(
        lexicon.mark(text_words.groupBy("word").count(), "listed"), weights
    )
    sorted_counts = counts.where("count > 1 OR unit_weight <> 1").orderBy(
        "count", "word"
    )
    vocabulary = SideTable.of(
        sorted_counts.withColumn("rank", monotonically_increasing_id())
    )
    entry = "if(count > 1, struct(rank AS words, unit_weight AS weights, listed), NULL)"
    by_text = vocabulary.join_onto(text_words, "word", "left").groupBy("text_id")
    aggregated = by_text.agg(
        expr("sum(coalesce(unit_weight, 1)) AS weight"),
        expr(f"collect_list({entry}) AS entries"),
    )
    list_columns = (col("entries")[name].alias(name) for name in _WORD_LIST_COLUMNS)
    profiles = aggregated.withColumn("entries", sort_array("entries")).select(
        "text_id", "weight", *list_columns
    )
    return profiles.withColumn("node", monotonically_increasing_id()).where(
        "array_contains(listed, true)"
    )


def _postings(profiles: DataFrame, min_sim: float) -> DataFrame:
    """Apply prefix filtering: emit a text's suffix at each word that could be the rarest shared word of a link."""
    starts = profiles.withColumn("start", expr("explode(sequence(1, size(words)))"))
    suffixes = starts.withColumns(
        {name: F.slice(name, "start", size(name)) for name in _WORD_LIST_COLUMNS}
    )
    overlap = expr("aggregate(weights, 0D, (total, one) -> total + one) / weight")
    return suffixes.where(
        array_contains("listed", True)
        & (overlap_similarity(overlap, size("words")) >= min_sim)
    )


def _find_links_in_buckets(
    df: DataFrame, find_links: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Find the links within each `bucket`. Large buckets are split into tiles, which are compared pairwise."""
    df = df.select("bucket", "node", "weight", *_WORD_LIST_COLUMNS)
    tile_counts = SideTable.of(
        df.groupBy("bucket").agg(
            F.ceil(F.sum(size("words")) / _TILE_WORDS).alias("n_tiles")
        )
    )
    tiled = tile_counts.join_onto(df, "bucket").withColumn(
        "tile", pmod(xxhash64("node"), "n_tiles")
    )
    replicated = tiled.withColumn("other", expr("explode(sequence(0, n_tiles - 1))"))
    tile_pairs = replicated.selectExpr(
        *df.columns,
        "tile",
        "least(tile, other) * n_tiles + greatest(tile, other) AS meeting",
    )
    return tile_pairs.groupBy("bucket", "meeting").applyInArrow(
        find_links, "node LONG, other LONG"
    )


def find_rewording_groups(
    texts: DataFrame, lexicon: WordList, weights: SideTable, threshold: float
) -> DataFrame:
    """Assign a `group` to each linked `text_id`. Linked texts share a lexicon word and score at least `threshold`.

    Texts are bucketed by their rarest shared word, and heavy texts are compared tile by tile. Only texts are shuffled,
    never pairs: each task compares its texts, skipping those already connected, and emits fewer links than texts.
    """
    min_sim = threshold - BOUND_MARGIN
    heavy_cutoff = _HEAVY_TEXT
    with eager_shuffle_cleanup(texts.sparkSession):
        n_posted_sql = f"coalesce(sum(if(weight <= {heavy_cutoff}, size(words) * (size(words) + 1L) / 2, 0)), 0)"
        profiles, metrics = checkpoint_with_metrics(
            _profiles(texts, lexicon, weights), n_posted=n_posted_sql
        )
        n_buckets = max(
            get_shuffle_partitions(texts), ceil(2 * metrics["n_posted"] / _TILE_WORDS)
        )
        postings = _postings(profiles.where(col("weight") <= heavy_cutoff), min_sim)
        word_buckets = postings.withColumn(
            "bucket", pmod(xxhash64(get("words", 0)), n_buckets)
        )
        light_links = _find_links_in_buckets(
            word_buckets, lambda table: find_links_by_first_word(table, threshold)
        )

        can_match_heavy = (
            overlap_similarity(col("weight") / heavy_cutoff, size("words")) >= min_sim
        )
        single_bucket = profiles.where(can_match_heavy).withColumn("bucket", lit(0))
        heavy_links = _find_links_in_buckets(
            single_bucket,
            lambda table: find_heavy_text_links(table, threshold, heavy_cutoff),
        )
        groups = connected_components(light_links.union(heavy_links))
    return profiles.join(groups, "node").selectExpr("text_id", "component AS group")
