"""Word segmentation and keyword search for chat text, which has no spaces between words."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    concat_ws,
    contains,
    count,
    length,
    split,
    transform,
    when,
)

from chatsieve.functions.cleaning import CJK_FIRST, CJK_LAST
from chatsieve.functions.text import explode_words
from chatsieve.jobs import job
from chatsieve.operators.chat import (
    get_cleaned_lines,
    join_contained_words,
    build_segmentation_dictionary,
    segmented,
)
from chatsieve.operators.corpus import first_day, n_accounts
from chatsieve.operators.obvious_words import ObviousWords
from chatsieve.operators.word_list import WordList
from chatsieve.sources.inputs import Inputs, Source
from chatsieve.sources.outputs import write_tsv
from chatsieve.sources.schemas import MESSAGE_KEY
from chatsieve.sources.workspace import checkpoint, resolve_new_output_folder


@job("chat_lines", "segment_words", "lexicon")
def segment_messages(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Clean chat lines and segment them into dictionary words, the input format of the matching jobs.

    Scanning left to right, each token is a run of digits, else the longest dictionary word, else a single character.
    Writes `uin`, `msgid` and `words` as TSV; the returned DataFrame also includes `line_id`.
    """
    folder = resolve_new_output_folder(spark, output)
    inputs = Inputs(spark, source)
    lines = segmented(
        get_cleaned_lines(inputs.raw("chat_lines")),
        build_segmentation_dictionary(inputs.raw("segment_words"), inputs.lexicon),
    )
    messages = checkpoint(lines.select("line_id", *MESSAGE_KEY))
    write_tsv(messages.drop("line_id"), folder)
    return messages


def _is_unknown_cjk_char_or_space(token: Column) -> Column:
    """Return the token if it is a single CJK character not in the line's `known` dictionary words, else a space."""
    is_unknown_char = (
        (length(token) == 1)
        & token.between(CJK_FIRST, CJK_LAST)
        & ~array_contains("known", token)
    )
    return when(is_unknown_char, token).otherwise(" ")


@job("chat_lines", "segment_words", "lexicon")
def unknown_word_candidates(
    spark: SparkSession, source: Source, *, min_accounts: int = 2
) -> DataFrame:
    """Find candidate slang: runs of out-of-vocabulary CJK characters used by at least `min_accounts` accounts."""
    inputs = Inputs(spark, source)
    dictionary = build_segmentation_dictionary(
        inputs.raw("segment_words"), inputs.lexicon
    )
    lines = segmented(get_cleaned_lines(inputs.raw("chat_lines")), dictionary)
    unknown_char_runs = split(
        concat_ws("", transform(split("words", " "), _is_unknown_cjk_char_or_space)),
        " ",
    )
    return (
        WordList(dictionary.rows.where("length(word) = 1"))
        .find(lines, "known")
        .select("uin", "log_day", explode_words(unknown_char_runs))
        .where("length(word) >= 2")
        .groupBy("word")
        .agg(count("*").alias("n_uses"), n_accounts(), first_day())
        .where(col("n_accounts") >= min_accounts)
    )


@job("chat_lines", "obvious_words")
def raw_keyword_hits(spark: SparkSession, source: Source) -> DataFrame:
    """Find `obvious_words` keywords in unsegmented chat; `disguised` flags those that only match after cleaning."""
    inputs = Inputs(spark, source)
    hits = join_contained_words(
        get_cleaned_lines(inputs.raw("chat_lines")),
        ObviousWords(inputs.obvious_words).labels,
    )
    return hits.select(
        "line_id",
        "uin",
        "msgid",
        "word",
        "label",
        (~contains("text", "word")).alias("disguised"),
    )
