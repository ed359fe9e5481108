"""Jobs that compute and explain lexical matches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    col,
    collect_list,
    get,
    sort_array,
    struct,
)

from chatsieve.functions.scores import quantize_score
from chatsieve.functions.text import distinct_tokens, explode_words
from chatsieve.jobs import job
from chatsieve.operators.lexical import LexicalMatchContext
from chatsieve.operators.side_table import SideTable
from chatsieve.operators.top_three import slots_by_posting, top_three
from chatsieve.sources.inputs import Inputs, Source
from chatsieve.sources.outputs import write_tsv
from chatsieve.sources.schemas import MESSAGE_ID, MESSAGE_KEY
from chatsieve.sources.workspace import checkpoint, resolve_new_output_folder


@job("messages", "exemplars", "lexicon", "online_types", "obvious_words")
def lexical_top3(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Find the three most similar exemplars and any obvious-word hit for each message containing a lexicon word.

    Candidates are the online exemplars that share a lexicon word with the message. Offline exemplars
    are matched like messages, with their label as the account. Unused match slots are left
    blank. Writes a 14-column TSV.
    """
    output_dir = resolve_new_output_folder(spark, output)
    inputs = Inputs(spark, source)
    return write_tsv(top_three(inputs.messages, inputs), output_dir)


@job("messages", "exemplars", "lexicon", "online_types", "obvious_words")
def lexical_match_as_written(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Run `lexical_top3` with ranking by postings, so one exemplar can fill several match slots.

    An exemplar is ranked once for each occurrence of a shared lexicon word on either side and for each
    duplicate of either row. Use this job for compatibility with existing results computed this way.
    """
    output_dir = resolve_new_output_folder(spark, output)
    inputs = Inputs(spark, source)
    return write_tsv(top_three(inputs.messages, inputs, slots_by_posting), output_dir)


@job("messages", "exemplars", "lexicon", "online_types")
def lexical_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Score and rank every (message, online exemplar) pair that shares a lexicon word."""
    context = LexicalMatchContext(Inputs(spark, source))
    pairs = context.index.pairs(context.texts).select(
        "text_id", "exemplar_id", "n_shared", "overlap", "sim", "match_rank"
    )
    # Join the exemplar text last to avoid shuffling it with the pairs.
    enriched_pairs = context.exemplars.join_onto(
        context.corpus.attach(pairs), "exemplar_id"
    )
    return enriched_pairs.select(
        *MESSAGE_KEY,
        "label",
        "exemplar_words",
        "n_shared",
        "overlap",
        "sim",
        "match_rank",
    )


def _with_words_by_weight(exemplars: SideTable, weights: SideTable) -> SideTable:
    """Return exemplars that contain weighted words, listed in `by_weight` by descending weight, then by word."""
    exemplar_cols = ("exemplar_id", "label", "exemplar_words", "tokens")
    sort_key = struct(-quantize_score("unit_weight"), "word")
    return SideTable.of(
        weights.join_onto(
            exemplars.rows.select(*exemplar_cols, explode_words("tokens")), "word"
        )
        .groupBy(*exemplar_cols)
        .agg(sort_array(collect_list(sort_key))["word"].alias("by_weight"))
    )


@job("messages", "exemplars", "lexicon", "online_types")
def match_explanation(spark: SparkSession, source: Source) -> DataFrame:
    """Explain each best match for moderators: shared words, unshared words and the highest-weighted shared word."""
    context = LexicalMatchContext(Inputs(spark, source))
    best_matches = context.texts.join(
        context.index.best(context.texts, columns=("exemplar_id", "sim")), "text_id"
    )
    # Take the words from the scored text so that only ids are shuffled on the message side of the join.
    joined = context.corpus.attach(best_matches.withColumnRenamed("words", "text"))
    matches = joined.select(
        *MESSAGE_ID, col("text").alias("words"), "exemplar_id", "sim"
    )

    exemplars = _with_words_by_weight(context.index.exemplars, context.weights)
    if not exemplars.small:
        # The shuffle join counts its keys first, so checkpoint to avoid scoring every text twice.
        matches = checkpoint(matches)
    # Build the word arrays after the last shuffle, as they are several times the size of a match row.
    message_tokens = distinct_tokens("words")
    exemplar_tokens = col("tokens")
    return exemplars.join_onto(matches, "exemplar_id").select(
        *MESSAGE_KEY,
        "label",
        "exemplar_words",
        "sim",
        sort_array(array_intersect(message_tokens, exemplar_tokens)).alias(
            "shared_words"
        ),
        sort_array(array_except(message_tokens, exemplar_tokens)).alias("message_only"),
        sort_array(array_except(exemplar_tokens, message_tokens)).alias(
            "exemplar_only"
        ),
        # Every shared lexicon word has a weight, and `array_intersect` preserves the order of its first array.
        get(array_intersect("by_weight", message_tokens), 0).alias("top_word"),
    )
