"""Bloom filter prefiltering that drops most non-matching rows at scan time, before a selective join shuffles them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

# Filter size in 64-bit words, which bounds the broadcast. The false positive rate is 1 in 16 at ten million keys.
_BITSET_WORDS = 1 << 20


def bloom_prefilter(
    probe_df: DataFrame, build_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Keep the rows whose join keys occur in `build_df`, plus false positives, using a fixed-size Bloom filter."""
    key_hash = f"xxhash64({', '.join(join_keys)})"
    word_index = f"pmod({key_hash}, {_BITSET_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    bloom = build_df.groupBy(expr(f"{word_index} AS bloom_word")).agg(
        expr(f"bit_or({bitmask}) AS bloom_bits")
    )
    return probe_df.join(
        broadcast(bloom),
        expr(f"bloom_word = {word_index} AND (~bloom_bits & ({bitmask})) = 0"),
        "semi",
    )
