"""Ranking of scored text-exemplar pairs and pivoting of the top matches into slot columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    get,
    isnotnull,
    least,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from chatsieve.functions.barrier import with_pushdown_barrier
from chatsieve.functions.scores import quantize_score, meets_threshold

N_SLOTS = 3


def top_k_rows_per_group(
    df: DataFrame,
    k: int,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    rank_col: str,
) -> DataFrame:
    """Return the top `k` rows of each group, with a 1-based row number in `rank_col`.

    Spark applies the limit in each task before the shuffle, so a large group is never sent to one task in full.
    """
    return df.withColumn(
        rank_col,
        row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by)),
    ).where(col(rank_col) <= k)


def filter_by_similarity(pairs: DataFrame, min_sim: float) -> DataFrame:
    """Keep the pairs whose `sim` meets `min_sim`."""
    return pairs.withColumn("sim", with_pushdown_barrier("sim")).where(
        meets_threshold("sim", min_sim)
    )


def with_match_rank(pairs: DataFrame, *tie_breakers: Column) -> DataFrame:
    """Add `match_rank`, the rank of each pair within its text. Exemplar ids are ordered by label, then by words."""
    window = Window.partitionBy("text_id").orderBy(
        quantize_score("sim").desc(), *tie_breakers, "exemplar_id"
    )
    return pairs.withColumn("match_rank", row_number().over(window))


def filter_top_matches(ranked_pairs: DataFrame, k: int) -> DataFrame:
    return ranked_pairs.where(col("match_rank") <= k)


def replicate_pairs(pairs: DataFrame, n_copies: Column) -> DataFrame:
    """Replicate each pair `n_copies` times, capped at `N_SLOTS`. `n_copies` must be positive."""
    return pairs.withColumn(
        "repeat", explode(sequence(lit(1), least(lit(N_SLOTS), n_copies)))
    ).drop("repeat")


def collect_ranked_matches(*columns: str) -> Column:
    """Return an aggregate that collects the given columns of a text's ranked rows into `matches`, best first."""
    match = when(isnotnull("match_rank"), struct("match_rank", *columns))
    return sort_array(collect_list(match)).alias("matches")


def slot_columns(**defaults: str | float) -> list[Column]:
    """Flatten `matches` into numbered columns. Each keyword maps a field to its default value for empty slots."""
    slots = [get("matches", position) for position in range(N_SLOTS)]
    return [
        coalesce(slot[field], lit(default)).alias(f"{field}_{slot_number}")
        for slot_number, slot in enumerate(slots, 1)
        for field, default in defaults.items()
    ]
