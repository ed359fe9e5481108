"""Review queues and samples for moderators and analysts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor, least, lit, xxhash64

from chatsieve.functions.scores import (
    LEXICAL_THRESHOLD,
    is_below_threshold_or_null,
    quantize_score,
)
from chatsieve.jobs import job
from chatsieve.operators.corpus import aggregate_by_text, n_accounts
from chatsieve.operators.lexical import LexicalMatchContext
from chatsieve.operators.ranking import top_k_rows_per_group
from chatsieve.operators.reviews import with_review
from chatsieve.sources.inputs import Inputs, Source
from chatsieve.sources.schemas import MESSAGE_KEY
from chatsieve.sources.workspace import checkpoint

_N_BANDS = 10


@job("messages", "exemplars", "lexicon", "online_types", "reviews")
def review_queue(
    spark: SparkSession,
    source: Source,
    *,
    threshold: float = LEXICAL_THRESHOLD,
    per_label: int = 20,
) -> DataFrame:
    """Return the top unreviewed flagged texts per abuse type, ranked by account count, then message count.

    A text counts as reviewed if any message with that text has a verdict.
    """
    inputs = Inputs(spark, source)
    context = LexicalMatchContext(inputs)
    messages = with_review(
        context.corpus.messages, inputs.reviews, "left", context.corpus.size
    )
    unreviewed = aggregate_by_text(
        messages, n_accounts(), count("review").alias("n_judged")
    ).where("n_judged = 0")
    flagged = unreviewed.join(context.index.flagged(unreviewed, threshold), "text_id")
    queue = top_k_rows_per_group(
        flagged,
        per_label,
        ["label"],
        [desc("n_accounts"), desc("n_messages"), "words"],
        "queue_rank",
    )
    return queue.select(
        "label", "queue_rank", "words", "sim", "n_messages", "n_accounts"
    )


@job("messages", "exemplars", "lexicon", "online_types")
def review_sample(
    spark: SparkSession, source: Source, *, per_stratum: int = 10, seed: int = 0
) -> DataFrame:
    """Sample matched messages, stratified by label and 0.1-wide score band, for unbiased precision estimates.

    Messages are ordered by a hash of the message key and the seed, so the sampling probability is
    independent of delivery count and the sample does not depend on row order.
    """
    context = LexicalMatchContext(Inputs(spark, source))
    band = least(
        lit(_N_BANDS - 1), floor(quantize_score("sim") * _N_BANDS / 1_000_000)
    ).cast("int")
    stratum_cols = ["label", "band"]
    banded_matches = context.index.best(context.texts).withColumn("band", band)
    messages = checkpoint(
        context.corpus.attach(banded_matches).select(*stratum_cols, *MESSAGE_KEY)
    )

    sampled = top_k_rows_per_group(
        messages,
        per_stratum,
        stratum_cols,
        [xxhash64(lit(seed), *MESSAGE_KEY), *MESSAGE_KEY],
        "draw",
    )
    stratum_sizes = messages.groupBy(*stratum_cols).agg(count("*").alias("n_stratum"))
    return sampled.join(stratum_sizes, stratum_cols).select(
        *stratum_cols, "draw", *MESSAGE_KEY, "n_stratum"
    )


@job("messages", "exemplars", "lexicon", "online_types")
def missed_campaign_texts(
    spark: SparkSession,
    source: Source,
    *,
    threshold: float = LEXICAL_THRESHOLD,
    min_accounts: int = 2,
    min_lexicon_words: int = 2,
) -> DataFrame:
    """Find exemplar coverage gaps: suspicious texts sent by multiple accounts with no match meeting `threshold`."""
    sent_at_aggs = [
        F.min("sent_at").alias("first_sent"),
        F.max("sent_at").alias("last_sent"),
    ]
    context = LexicalMatchContext(Inputs(spark, source), per_message=sent_at_aggs)
    texts = aggregate_by_text(
        context.lexicon.holding(context.corpus.messages, min_lexicon_words),
        n_accounts(),
        F.min("first_sent").alias("first_sent"),
        F.max("last_sent").alias("last_sent"),
    )
    campaigns = checkpoint(texts.where(col("n_accounts") >= min_accounts))
    best_matches = context.index.best(campaigns).selectExpr(
        "text_id", "label AS nearest_label", "sim AS nearest_sim"
    )
    return (
        campaigns.join(best_matches, "text_id", "left")
        .where(is_below_threshold_or_null("nearest_sim", threshold))
        .select(
            "words",
            "n_accounts",
            "n_messages",
            "first_sent",
            "last_sent",
            "nearest_label",
            "nearest_sim",
        )
    )
