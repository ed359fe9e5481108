"""Campaign detection by grouping near-duplicate suspicious texts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from chatsieve.functions.scores import LEXICAL_THRESHOLD
from chatsieve.jobs import job
from chatsieve.operators.corpus import first_day, n_accounts
from chatsieve.operators.lexical import LexicalMatchContext
from chatsieve.operators.rewordings import find_rewording_groups
from chatsieve.operators.skew import SaltedJoin
from chatsieve.sources.inputs import Inputs, Source
from chatsieve.sources.workspace import (
    checkpoint,
    checkpoint_with_count,
    eager_shuffle_cleanup,
)


@job("messages", "exemplars", "lexicon", "online_types")
def reworded_campaigns(
    spark: SparkSession, source: Source, *, threshold: float = LEXICAL_THRESHOLD
) -> DataFrame:
    """Group near-duplicate suspicious texts into campaigns, whether or not they match an exemplar.

    Two texts are linked if they share a lexicon word and their lexical similarity reaches `threshold`. Returns each
    linked text with its campaign's most frequent text, size, first day and number of already flagged messages.
    """
    with eager_shuffle_cleanup(spark):
        context = LexicalMatchContext(Inputs(spark, source), per_message=[first_day()])
        texts = checkpoint(context.texts)
        groups = find_rewording_groups(
            texts, context.lexicon, context.weights, threshold
        )
        flags = context.index.flagged(texts, threshold).select("text_id", "label")
        members, n_members = checkpoint_with_count(
            texts.join(groups, "text_id").join(flags, "text_id", "left")
        )

    most_frequent_text = F.min(struct(-col("n_messages"), "words"))["words"].alias(
        "campaign_words"
    )
    campaigns = (
        members.groupBy("group")
        .agg(most_frequent_text, count("*").alias("n_texts"))
        .where("n_texts > 1")
    )
    count_exprs = (
        count("*").alias("n_messages"),
        n_accounts(),
        count("label").alias("n_flagged"),
    )
    stats = (
        context.corpus.attach(members)
        .groupBy("group")
        .agg(*count_exprs, F.min("first_day").alias("first_day"))
    )
    salted_join = SaltedJoin(members.select("group", "words"), ["group"], n_members)
    return salted_join.join(campaigns.join(stats, "group")).drop("group")
