"""Parsing and cleaning of raw chat lines, with word matching and segmentation for unspaced text."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_union,
    arrow_udf,
    col,
    collect_list,
    contains,
    explode,
    get,
    lit,
    regexp_extract_all,
    size,
    split,
    substring,
    when,
)

from chatsieve.functions.barrier import with_pushdown_barrier
from chatsieve.functions.cleaning import cleaned
from chatsieve.functions.longest_match import LongestMatchSegmenter
from chatsieve.functions.text import split_tab_fields
from chatsieve.operators.side_table import SideTable

LINE_FIELDS = ("uin", "msgid", "text")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add `n_fields` and `accepted`, and populate `uin`, `msgid` and `text` for accepted lines."""
    is_accepted = size("fields") == len(LINE_FIELDS)
    field_columns = [
        when(is_accepted, get("fields", position)).alias(name)
        for position, name in enumerate(LINE_FIELDS)
    ]
    split_lines = lines.withColumn(
        "fields", with_pushdown_barrier(split_tab_fields(col("line")))
    )
    return split_lines.select(
        *lines.columns,
        size("fields").alias("n_fields"),
        is_accepted.alias("accepted"),
        *field_columns
    )


def get_accepted_lines(lines: DataFrame) -> DataFrame:
    return parse_lines(lines).where("accepted").drop("line", "n_fields", "accepted")


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the original lines that have the wrong number of fields, with `n_fields` added."""
    return parse_lines(lines).where("NOT accepted").select(*lines.columns, "n_fields")


def get_cleaned_lines(lines: DataFrame) -> DataFrame:
    return get_accepted_lines(lines).withColumn("cleaned", cleaned("text"))


def join_contained_words(lines: DataFrame, words: SideTable) -> DataFrame:
    """Join each line to the distinct, non-empty words that occur anywhere in its `cleaned` text.

    A word's first two characters serve as the join key, so this is an equi-join followed by a substring check.
    """
    unigrams = split("cleaned", "")
    bigrams = regexp_extract_all("cleaned", lit("(?=(..))"), 1)
    line_ngrams = lines.withColumn("start", explode(array_union(unigrams, bigrams)))
    candidates = words.select("*", substring("word", 1, 2).alias("start")).join_onto(
        line_ngrams, "start"
    )
    return candidates.where(contains("cleaned", "word")).drop("start")


def build_segmentation_dictionary(
    segment_words: DataFrame, lexicon: DataFrame
) -> SideTable:
    """Union the general dictionary with the lexicon so that segmentation does not split suspicious words."""
    words = segment_words.select("word").union(lexicon.select("word"))
    return SideTable.of(
        words.where("word <> '' AND NOT contains(word, ' ')").distinct()
    )


def segmented(lines: DataFrame, dictionary: SideTable) -> DataFrame:
    """Segment the `cleaned` text into `words` by longest match, dropping lines with no tokens."""
    lines = lines.withColumn("cleaned", with_pushdown_barrier("cleaned")).where(
        "trim(cleaned) <> ''"
    )
    segment = _segment_with_broadcast if dictionary.small else _segment_with_join
    return segment(lines, dictionary)


def _segment_with_broadcast(lines: DataFrame, dictionary: SideTable) -> DataFrame:
    broadcast_words = lines.sparkSession.sparkContext.broadcast(
        dictionary.to_arrow("word")["word"].to_pylist()
    )

    @arrow_udf("string")
    def segment(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        segmenter = LongestMatchSegmenter(broadcast_words.value)
        for texts in batches:
            yield pa.array(map(segmenter.cut, texts.to_pylist()), pa.string())

    return lines.withColumn("words", segment("cleaned"))


def _segment_with_join(lines: DataFrame, dictionary: SideTable) -> DataFrame:
    """Segment with a dictionary too large to broadcast, by joining each line to only the words it contains."""

    @arrow_udf("string")
    def segment(texts: pa.Array, contained_words: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), contained_words.to_pylist())
        return pa.array(
            (LongestMatchSegmenter(words or ()).cut(text) for text, words in pairs),
            pa.string(),
        )

    matches = join_contained_words(lines.select("line_id", "cleaned"), dictionary)
    words_per_line = matches.groupBy("line_id").agg(
        collect_list("word").alias("contained")
    )
    return (
        lines.join(words_per_line, "line_id", "left")
        .withColumn("words", segment("cleaned", "contained"))
        .drop("contained")
    )
