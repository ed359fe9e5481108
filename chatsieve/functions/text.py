"""Column expressions for tab-separated lines and space-separated words."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    lit,
    rtrim,
    sha2,
    size,
    split,
    substring,
    unhex,
    when,
)

# Tokens are never empty, so the empty string is a safe sentinel for counting rows alongside words.
ROW_SENTINEL = ""


def tokens(text: Column | str = "words") -> Column:
    """Split on ASCII spaces and drop empty tokens, preserving order and duplicates."""
    return array_remove(split(text, " "), "")


def distinct_tokens(text: Column | str = "words") -> Column:
    return array_distinct(tokens(text))


def count_occurrences(word: Column, words: Column | str) -> Column:
    """Count the occurrences of a word in an array."""
    return size(words) - size(array_remove(words, word))


def count_equal_pairs(left: str, right: str) -> Column:
    """Count the pairs of equal words across two arrays, including duplicates on both sides."""
    return aggregate(
        left,
        lit(0).cast("long"),
        lambda acc, word: acc + count_occurrences(word, right),
    )


def explode_words(words: Column | str, *, and_row_mark: bool = False) -> Column:
    """Explode an array into the column `word`.

    If `and_row_mark` is set, each row also emits `ROW_SENTINEL`, so words and rows can be counted in one pass.
    """
    return explode(
        concat(words, array(lit(ROW_SENTINEL))) if and_row_mark else words
    ).alias("word")


def is_row_sentinel() -> Column:
    return col("word") == ROW_SENTINEL


def split_tab_fields(line: Column) -> Column:
    """Split a line on tabs and drop trailing empty fields. An empty or all-tab line yields an empty array."""
    # Trimming scans the whole line, so apply it only to the few lines that end in a tab.
    trimmed = when(line.endswith("\t"), rtrim(line, lit("\t"))).otherwise(line)
    return when(trimmed != "", split(trimmed, "\t")).otherwise(array())


def is_well_formed(*columns: str) -> Column:
    """Check that the columns round-trip as a TSV line: no nulls, tabs or line breaks, and a non-empty last field."""
    checks = [f"{name} IS NOT NULL" for name in columns]
    checks.append(f"{columns[-1]} <> ''")
    checks += [
        f"NOT contains({name}, '{separator}')"
        for name in columns
        for separator in "\t\r\n"
    ]
    return expr(" AND ".join(checks))


def digest(*columns: Column | str) -> Column:
    """Hash tab-free values to a 16-byte key (truncated SHA-256) to keep long texts out of shuffles and state."""
    return substring(unhex(sha2(concat_ws("\t", *columns), 256)), 1, 16)
