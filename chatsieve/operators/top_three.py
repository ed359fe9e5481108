"""Wide-format lexical match output: three match slots and an obvious-word hit per message."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    get,
    lit,
    size,
    sort_array,
    when,
)

from chatsieve.functions.text import count_equal_pairs, tokens
from chatsieve.operators.concurrency import run_concurrently
from chatsieve.operators.corpus import Corpus
from chatsieve.operators.exemplars import union_messages_and_exemplars
from chatsieve.operators.frequencies import word_weights
from chatsieve.operators.lexical import LexicalIndex, prepare_exemplars
from chatsieve.operators.obvious_words import ObviousWords
from chatsieve.operators.ranking import (
    N_SLOTS,
    collect_ranked_matches,
    replicate_pairs,
    slot_columns,
)
from chatsieve.operators.side_table import SideTable
from chatsieve.operators.word_list import WordList
from chatsieve.sources.inputs import Inputs
from chatsieve.sources.schemas import MESSAGE_KEY

TOP_THREE_SCHEMA = (
    "uin STRING, msgid STRING, words STRING, hit_word STRING, hit_label STRING, "
    + ", ".join(
        f"label_{slot} STRING, sim_{slot} DOUBLE, n_shared_{slot} INT"
        for slot in range(1, N_SLOTS + 1)
    )
)

SlotFiller = Callable[[Corpus, LexicalIndex, ObviousWords], DataFrame]


def _evidence(
    texts: DataFrame, top_pairs: DataFrame, obvious: ObviousWords
) -> DataFrame:
    """Collect the `matches` and `obvious` words of each text in a single aggregation."""
    hits = obvious.hits(texts).selectExpr("text_id", "struct(word, label) AS hit")
    return (
        top_pairs.unionByName(hits, allowMissingColumns=True)
        .groupBy("text_id")
        .agg(
            collect_ranked_matches("label", "sim", "n_shared"),
            sort_array(collect_list("hit")).alias("obvious"),
        )
    )


def _format_top_three(messages: DataFrame) -> DataFrame:
    """Build the output. The hit is the only obvious word or, given several, the first with the best match's label."""
    same_label_hits = expr(
        "filter(obvious, hit -> hit.label = coalesce(get(matches, 0).label, ''))"
    )
    hit = get(when(size("obvious") == 1, col("obvious")).otherwise(same_label_hits), 0)
    return messages.withColumn("hit", hit).select(
        *MESSAGE_KEY,
        coalesce("hit.word", lit("")).alias("hit_word"),
        coalesce("hit.label", lit("")).alias("hit_label"),
        *slot_columns(label="", sim=0.0, n_shared=0),
    )


def slots_by_exemplar(
    corpus: Corpus, index: LexicalIndex, obvious: ObviousWords
) -> DataFrame:
    """Fill each slot with a distinct exemplar."""
    texts = corpus.texts()
    return _format_top_three(
        corpus.attach(
            _evidence(texts, index.pairs(texts, best=N_SLOTS), obvious), "left"
        )
    )


def slots_by_posting(
    corpus: Corpus, index: LexicalIndex, obvious: ObviousWords
) -> DataFrame:
    """Fill one slot per matching pair of exemplar and message postings, so an exemplar can fill several slots.

    The pairs are counted rather than materialized. Duplicates can only displace lower-ranked exemplars, so
    the count is needed only for the top three.
    """
    texts = corpus.texts()
    top_pairs = index.pairs(texts, best=N_SLOTS).select(
        "text_id", "exemplar_id", "match_rank", "sim", "n_shared"
    )
    top_pairs = index.exemplars.select(
        "exemplar_id", "label", "index_words", "exemplar_rows"
    ).join_onto(top_pairs, "exemplar_id")
    top_pairs = top_pairs.join(
        texts.select("text_id", tokens().alias("tokens")), "text_id"
    )
    replicated = replicate_pairs(
        top_pairs, col("exemplar_rows") * count_equal_pairs("index_words", "tokens")
    )
    # A message takes the matches of its text, each repeated once per delivery of the message.
    matches = array(
        *(
            get("matches", (slot / col("n_copies")).cast("int"))
            for slot in range(N_SLOTS)
        )
    )
    return _format_top_three(
        corpus.attach(_evidence(texts, replicated, obvious), "left").withColumn(
            "matches", matches
        )
    )


def scan_with_offline_exemplars(
    messages: DataFrame, inputs: Inputs, lexicon: WordList
) -> tuple[Corpus, SideTable]:
    """Return the corpus to match and its word weights.

    Exemplars with an offline label are matched like messages to show which exemplars they resemble,
    but are not counted as messages when computing the weights.
    """
    combined = union_messages_and_exemplars(
        messages, inputs.exemplars.join(inputs.online_types, "label", "anti")
    )
    corpus = Corpus(
        combined,
        lexicon,
        count("*").alias("n_copies"),
        counted=col("source") == "message",
    )
    return corpus, word_weights(corpus.counts, inputs.exemplars, lexicon)


def top_three(
    messages: DataFrame, inputs: Inputs, fill_slots: SlotFiller = slots_by_exemplar
) -> DataFrame:
    """Match valid messages against the exemplars and word lists in `inputs`, using weights from those messages."""
    lexicon = WordList(inputs.lexicon)
    (corpus, weights), exemplars, obvious = run_concurrently(
        inputs.spark,
        lambda: scan_with_offline_exemplars(messages, inputs, lexicon),
        lambda: prepare_exemplars(inputs, lexicon),
        lambda: ObviousWords(inputs.obvious_words),
    )
    return fill_slots(corpus, LexicalIndex(exemplars.where("online"), weights), obvious)
