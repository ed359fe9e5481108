"""Membership tests against a list of words."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    collect_list,
    expr,
    lit,
    size,
)

from chatsieve.functions.text import digest, distinct_tokens, explode_words, tokens
from chatsieve.operators.side_table import SideTable, broadcast_limit
from chatsieve.operators.skew import SaltedJoin

MAX_INLINE_WORDS = 50_000
MAX_INLINE_WORD_BYTES = 1_024


def _sql_literal(word: str) -> str:
    """Format a word as a SQL string literal. Non-alphanumeric words are hex-encoded to prevent SQL injection."""
    return f"'{word}'" if word.isalnum() else f"string(X'{word.encode().hex()}')"


def aggregate_hits(
    rows: DataFrame, lookup_table: DataFrame, *aggregates: Column
) -> DataFrame:
    """Join each token of `words` to a large lookup table keyed by `word` and add aggregates over the matches.

    The aggregates are null for rows with no match. Both joins are salted against skew from frequent words and duplicate texts.
    """
    keyed_rows = rows.withColumn("lookup_id", digest("words"))
    text_tokens = (
        keyed_rows.select("lookup_id", "words")
        .distinct()
        .select("lookup_id", explode_words(tokens()))
    )
    text_aggregates = (
        SaltedJoin(text_tokens, ["word"])
        .join(lookup_table)
        .groupBy("lookup_id")
        .agg(*aggregates)
    )
    return (
        SaltedJoin(keyed_rows, ["lookup_id"])
        .join(text_aggregates, "left")
        .drop("lookup_id")
    )


class WordList:
    """The distinct values of a string column, used for membership tests.

    A short list is inlined into the query plan as a hash set (`inline`), so rows are tested during the scan, before
    any shuffle and without being exploded. A list that exceeds the inline limits falls back to an equivalent join.
    """

    def __init__(self, rows: DataFrame, column: str = "word"):
        word_rows = rows.select(column).toDF("word")
        self.rows = word_rows.distinct()
        limit = min(
            MAX_INLINE_WORDS,
            broadcast_limit(rows.sparkSession) // MAX_INLINE_WORD_BYTES,
        )
        # Fetch one extra row to detect an oversized list. Oversized words are returned as null.
        head = word_rows.selectExpr(
            f"if(octet_length(word) <= {MAX_INLINE_WORD_BYTES}, word, NULL)"
        ).take(limit + 1)
        words = {word for (word,) in head}
        self.inline = len(head) <= limit and None not in words
        self._literals = (
            ", ".join(map(_sql_literal, sorted(words))) if self.inline else None
        )

    def _lists(self, value: str) -> str:
        """Build the membership predicate as SQL, because `Column.isin` makes one JVM call per word."""
        return f"{value} IN ({self._literals})" if self._literals else "false"

    def _joined(self, rows: DataFrame, how: str) -> DataFrame:
        if rows.isStreaming:
            return SideTable.of(self.rows).join_onto(rows, "word", how)
        return SaltedJoin(rows, ["word"]).join(self.rows, how)

    def mark(self, rows: DataFrame, output_col: str, column: str = "word") -> DataFrame:
        """Add a boolean `output_col` indicating whether the value of `column` is in the list."""
        if self.inline:
            return rows.withColumn(output_col, expr(self._lists(column)))
        lookup_table = self.rows.toDF(column).withColumn(output_col, lit(True))
        return (
            rows.join(lookup_table, column, "left")
            .fillna({output_col: False})
            .select(*rows.columns, output_col)
        )

    def listed(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose `word` is in the list."""
        return (
            rows.where(self._lists("word"))
            if self.inline
            else self._joined(rows, "semi")
        )

    def unlisted(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose `word` is not in the list."""
        return (
            rows.where(f"NOT {self._lists('word')}")
            if self.inline
            else self._joined(rows, "anti")
        )

    def find(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add an array `output_col` of the matching tokens in `words`, including duplicates. Order is not guaranteed."""
        if self.inline:
            return rows.withColumn(
                output_col,
                expr(f"filter(split(words, ' '), token -> {self._lists('token')})"),
            )
        matches = aggregate_hits(
            rows, self.rows, collect_list("word").alias(output_col)
        )
        return matches.select(
            *rows.columns, coalesce(output_col, array()).alias(output_col)
        )

    def holding(self, rows: DataFrame, at_least: int = 1) -> DataFrame:
        """Return the rows whose `words` contain `at_least` or more distinct tokens from the list."""
        n_matches = size("found" if at_least == 1 else array_distinct("found"))
        return self.find(rows, "found").where(n_matches >= at_least).drop("found")

    def lacking(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose `words` contain no token from the list."""
        return self.find(rows, "found").where("size(found) = 0").drop("found")

    def postings(self, rows: DataFrame) -> DataFrame:
        """Explode each row into one row per distinct matching token in `words`, added as `word`."""
        if self.inline:
            return self.find(rows, "listed").select(
                *rows.columns, explode_words(array_distinct("listed"))
            )
        return self.listed(rows.select("*", explode_words(distinct_tokens())))

    def sightings(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add matching tokens like `find`, but without an aggregation so that it works on streaming DataFrames.

        A row with several matching tokens may be emitted once per token. Rows with no match are dropped.
        """
        if self.inline:
            return self.find(rows, output_col).where(size(output_col) > 0)
        return self.postings(rows).select(
            *rows.columns, array("word").alias(output_col)
        )
