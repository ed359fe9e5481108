"""Risk score propagation over the bipartite graph of accounts and the texts they send."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from chatsieve.jobs import job
from chatsieve.operators.corpus import get_text_senders
from chatsieve.operators.reviews import is_cleared, get_latest_reviews
from chatsieve.operators.skew import SaltedJoin
from chatsieve.operators.word_list import WordList
from chatsieve.sources.inputs import Inputs, Source
from chatsieve.sources.workspace import checkpoint, checkpoint_with_count

# Iterations within one query plan reuse the edge shuffles, but planning slows down as the plan grows.
_STEPS_PER_CHECKPOINT = 3


@job("messages", "lexicon", "reviews")
def account_risk_propagation(
    spark: SparkSession,
    source: Source,
    *,
    steps: int = 10,
    own_share: float = 0.15,
    min_lexicon_words: int = 2
) -> DataFrame:
    """Propagate risk from accounts with confirmed abuse to accounts that send the same suspicious texts.

    An account is `confirmed` when the latest review of any of its message IDs finds abuse. Each iteration scores
    a text as the mean risk of its senders. An account's risk is then the weighted average of its prior (1 if
    confirmed, else 0), with weight `own_share`, and the mean score of its texts.
    """
    if steps < 1:
        raise ValueError("steps must be at least 1")
    inputs = Inputs(spark, source)
    suspicious_messages = WordList(inputs.lexicon).holding(
        inputs.messages, min_lexicon_words
    )
    text_senders, n_text_senders = checkpoint_with_count(
        get_text_senders(suspicious_messages)
    )
    account_join = SaltedJoin(text_senders, ["uin"], n_text_senders)
    text_join = SaltedJoin(text_senders, ["text_id"], n_text_senders)
    confirmed_abusers = (
        get_latest_reviews(inputs.reviews)
        .where(~is_cleared())
        .selectExpr("uin", "true AS confirmed")
        .distinct()
    )
    edges = checkpoint(
        account_join.join(confirmed_abusers, "left").fillna({"confirmed": False})
    )

    prior_risk = col("confirmed").cast("double")
    text_score = avg("risk").alias("score")
    n_texts = count("*").alias("n_texts")
    account_risk = (own_share * prior_risk + (1 - own_share) * avg("score")).alias(
        "risk"
    )

    def propagate_risk(senders: DataFrame) -> DataFrame:
        scored_edges = text_join.join(
            senders.groupBy("text_id").agg(text_score), rows=edges
        )
        return scored_edges.groupBy("uin", "confirmed").agg(n_texts, account_risk)

    accounts = propagate_risk(edges.withColumn("risk", prior_risk))
    for completed_steps in range(1, steps):
        risks = accounts.select("uin", "risk")
        if completed_steps % _STEPS_PER_CHECKPOINT == 0:
            risks = checkpoint(risks)
        accounts = propagate_risk(account_join.join(risks, rows=edges))
    return accounts.select("uin", "n_texts", "confirmed", "risk")
