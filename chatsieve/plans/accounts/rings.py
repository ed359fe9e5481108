"""Detection of account rings: groups of accounts that send the same suspicious texts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from chatsieve.jobs import job
from chatsieve.operators.components import connected_components
from chatsieve.operators.corpus import get_text_senders
from chatsieve.operators.skew import SaltedJoin
from chatsieve.operators.word_list import WordList
from chatsieve.sources.inputs import Inputs, Source
from chatsieve.sources.workspace import checkpoint_with_count


@job("messages", "lexicon")
def account_rings(
    spark: SparkSession, source: Source, *, min_lexicon_words: int = 3
) -> DataFrame:
    """Find rings (connected components) of accounts linked by sending the same suspicious texts.

    Returns each linked account with its ring ID (the smallest account ID in the ring) and the ring's
    account and shared text counts. Each text links its senders to a single hub account, so the number
    of edges is linear rather than quadratic in the number of senders.
    """
    inputs = Inputs(spark, source)
    suspicious_messages = WordList(inputs.lexicon).holding(
        inputs.messages, min_lexicon_words
    )
    text_senders, n_text_senders = checkpoint_with_count(
        get_text_senders(suspicious_messages)
    )
    shared_texts = (
        text_senders.groupBy("text_id")
        .agg(F.min("uin").alias("hub"), count("*").alias("n"))
        .where("n >= 2")
    )
    edges = (
        SaltedJoin(text_senders, ["text_id"], n_text_senders)
        .join(shared_texts)
        .select("uin", "hub")
    )

    texts_per_hub = shared_texts.groupBy(col("hub").alias("uin")).agg(
        count("*").alias("n_texts")
    )
    members = connected_components(edges).withColumnRenamed("node", "uin")
    members, n_members = checkpoint_with_count(
        members.join(texts_per_hub, "uin", "left")
    )
    rings = members.groupBy("component").agg(
        F.min("uin").alias("ring_id"),
        count("*").alias("ring_size"),
        F.sum("n_texts").alias("n_texts"),
    )
    return (
        SaltedJoin(members.drop("n_texts"), ["component"], n_members)
        .join(rings)
        .drop("component")
    )
