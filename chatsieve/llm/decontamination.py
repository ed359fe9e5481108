"""Detect benchmark items in documents, either verbatim or with substituted numbers, names and units.

Both sides are normalised to templates and joined on the hashes of their sliding windows. Matches at the same offset
form an alignment, which is accepted if it is long enough and fills the item's slots consistently. Only built-in
DataFrame functions are used. If the benchmark's measured size allows a broadcast, only matching windows are shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    get,
    greatest,
    initcap,
    isnotnull,
    least,
    lit,
    lower,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from chatsieve.llm.documents import identity, exclude_by_identity
from chatsieve.llm.templates import Slot, as_templates, is_slot
from chatsieve.operators.side_table import SideTable

# Windows with fewer non-slot words (e.g. numeric tables) would match almost anywhere, so they must match verbatim.
_MIN_FIXED_WORDS = 2


@dataclass(frozen=True)
class LeakRule:
    """Leak thresholds: a match must cover `min_words` words (or all of a shorter item) in windows of `window` words.

    Unless that many words match verbatim, the match must also cover at least `min_share` of the item and have at
    most `max_conflicts` inconsistent slot substitutions.
    """

    window: int = 6
    min_words: int = 13
    min_share: float = 0.6
    max_conflicts: int = 0


def _build_windows(templates: DataFrame, window_size: int) -> DataFrame:
    """Explode templates into one row per sliding window, with its `start`, join `key`, `words` and `shapes`."""
    starts = when(
        size("words") >= window_size, sequence(lit(0), size("words") - window_size)
    )
    start = col("start")
    shapes, words = (
        [get(name, start + step) for step in range(window_size)]
        for name in ("shapes", "words")
    )
    n_fixed = sum((~is_slot(shape)).cast("int") for shape in shapes)
    join_key = when(n_fixed >= _MIN_FIXED_WORDS, xxhash64(*shapes)).otherwise(
        xxhash64(*words)
    )
    sliced_cols = {
        name: F.slice(name, start + 1, window_size) for name in ("words", "shapes")
    }
    return templates.withColumn("start", explode(starts)).withColumns(
        {"key": join_key, **sliced_cols}
    )


def _build_benchmark_windows(benchmark: DataFrame, window_size: int) -> SideTable:
    """Index items with case and punctuation variants to catch verbatim copies, as name detection is case-sensitive."""
    variants = array(
        "text", lower("text"), initcap("text"), regexp_replace("text", r"\p{P}", "")
    )
    item_variants = benchmark.select(
        "item_id", posexplode(variants).alias("spelling", "text")
    )
    templates = as_templates(
        item_variants, struct("spelling", "item_id").alias("origin")
    )
    deduplicated = templates.groupBy("words", "shapes").agg(
        F.min("origin").alias("origin")
    )
    item = struct(
        "origin.*",
        xxhash64("words", "shapes").alias("content"),
        size("words").alias("n_words"),
    )
    windows = _build_windows(
        deduplicated.select(item.alias("item"), "words", "shapes"), window_size
    )
    return SideTable.of(
        windows.withColumnsRenamed({"start": "item_start", "words": "item_words"})
    )


def _align_words(docs: DataFrame, benchmark: DataFrame, window_size: int) -> DataFrame:
    """Pair each matched benchmark word (`asked`) with its document word (`found`) for each alignment `offset`."""
    windows = _build_windows(as_templates(docs, identity()), window_size).drop("shapes")
    matched_windows = _build_benchmark_windows(benchmark, window_size).join_onto(
        windows, "key"
    )
    words = matched_windows.select(
        "identity",
        "item",
        (col("start") - col("item_start")).alias("offset"),
        (col("words") == col("item_words")).alias("verbatim"),
        "start",
        posexplode(arrays_zip("shapes", "item_words", "words")).alias("step", "word"),
    )
    return words.groupBy(
        "identity",
        "item",
        "offset",
        (col("start") + col("step")).alias("position"),
        col("word.shapes").alias("shape"),
        col("word.item_words").alias("asked"),
        col("word.words").alias("found"),
    ).agg(F.max("verbatim").alias("verbatim"))


def _substitution_conflicts() -> Column:
    """Count inconsistent substitutions: one value with several replacements, or several names with the same one."""

    def count_distinct_if(condition: Column, *columns: str) -> Column:
        return size(collect_set(when(condition, struct(*columns))))

    # Pronouns are exempt because "her" maps to both "him" and "his".
    is_checked_slot = is_slot(col("shape")) & (col("shape") != Slot.PRONOUN.value)
    is_name = col("shape") == Slot.NAME.value
    n_one_to_many = count_distinct_if(
        is_checked_slot, "asked", "found"
    ) - count_distinct_if(is_checked_slot, "asked")
    return (
        n_one_to_many
        + count_distinct_if(is_name, "asked", "found")
        - count_distinct_if(is_name, "found")
    )


def _find_leaks_by_identity(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule
) -> DataFrame:
    alignments = (
        _align_words(docs, benchmark, rule.window)
        .groupBy("identity", "item", "offset")
        .agg(
            F.min("position").alias("first_word"),
            F.max("position").alias("last_word"),
            count("*").alias("n_words"),
            count_if(col("asked") != col("found")).alias("n_changed"),
            count_if("verbatim").alias("n_verbatim"),
            _substitution_conflicts().alias("n_conflicts"),
        )
    )
    min_verbatim = least("item.n_words", lit(rule.min_words))
    min_fuzzy = greatest(min_verbatim, col("item.n_words") * rule.min_share)
    is_fuzzy_match = (
        (col("item.spelling") == 0)
        & (col("n_words") >= min_fuzzy)
        & (col("n_conflicts") <= rule.max_conflicts)
    )
    accepted = alignments.where((col("n_verbatim") >= min_verbatim) | is_fuzzy_match)
    longest = F.max(
        struct("n_words", -col("n_changed"), "first_word", "last_word", "n_changed")
    ).alias("best")
    best = accepted.groupBy("identity", "item.item_id").agg(longest)
    return best.select(
        "identity",
        "item_id",
        "best.first_word",
        "best.last_word",
        "best.n_words",
        "best.n_changed",
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return the longest leaked span per `doc_id` and `item_id`, from `first_word` to `last_word` (zero-based).

    `n_words` counts matched words and `n_changed` counts substituted slots. `benchmark` must have `item_id` and `text`;
    duplicate items use the smallest id. On either side, texts that are null or shorter than one window never match.
    Duplicate rows count once, other columns are ignored and empty inputs produce no rows.
    """
    return (
        _find_leaks_by_identity(docs, benchmark, rule)
        .select("identity.doc_id", "*")
        .drop("identity")
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return `doc_id`, `contaminated` and `leaks` (`find_leaks` results sorted by `item_id`) for every input row."""
    leak = struct("item_id", "first_word", "last_word", "n_words", "n_changed")
    doc_leaks = (
        _find_leaks_by_identity(docs, benchmark, rule)
        .groupBy("identity")
        .agg(sort_array(collect_list(leak)).alias("leaks"))
    )
    joined = SideTable.of(doc_leaks).join_onto(
        docs.select(identity()), "identity", "left"
    )
    leaks = coalesce("leaks", array()).alias("leaks")
    return joined.select(
        "identity.doc_id", isnotnull("leaks").alias("contaminated"), leaks
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return the rows with no `find_leaks` match, preserving all columns and duplicate rows."""
    return exclude_by_identity(
        docs,
        SideTable.of(
            _find_leaks_by_identity(docs, benchmark, rule).select("identity").distinct()
        ),
    )
