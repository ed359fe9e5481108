"""Message-level moderation decisions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from chatsieve.functions.scores import (
    LEXICAL_THRESHOLD,
    is_abusive,
    quantize_score,
    meets_threshold,
)
from chatsieve.jobs import job
from chatsieve.operators.bloom import bloom_prefilter
from chatsieve.operators.corpus import with_text_id
from chatsieve.operators.lexical import LexicalMatchContext
from chatsieve.operators.ranking import N_SLOTS
from chatsieve.sources.inputs import Inputs, Source
from chatsieve.sources.outputs import write_partitioned_table
from chatsieve.sources.schemas import MESSAGE_ID, MESSAGE_KEY
from chatsieve.sources.workspace import checkpoint, resolve_new_output_folder


@job("messages", "exemplars", "lexicon", "online_types")
def flag_messages(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    threshold: float = LEXICAL_THRESHOLD
) -> DataFrame:
    """Flag messages that match an abusive exemplar, unless a benign exemplar ranks higher.

    Writes one row per message whose best match meets `threshold` to a table partitioned by label. Rows with
    a benign label are not `flagged`. The `rival_*` columns describe the best match with a different label.
    """
    output_path = resolve_new_output_folder(spark, output)
    context = LexicalMatchContext(Inputs(spark, source))
    has_different_label = col("pair.label") != col("best.label")
    decisions = (
        context.index.pairs(context.texts)
        .select("text_id", struct("match_rank", "label", "sim").alias("pair"))
        .withColumn("best", F.min("pair").over(Window.partitionBy("text_id")))
        .where(meets_threshold("best.sim", threshold))
        .groupBy("text_id")
        .agg(
            F.min("pair").alias("best"),
            F.min(when(has_different_label, col("pair"))).alias("rival"),
        )
    )
    message_decisions = context.corpus.attach(decisions).select(
        *MESSAGE_KEY,
        "best.label",
        "best.sim",
        is_abusive("best.label").alias("flagged"),
        col("rival.label").alias("rival_label"),
        col("rival.sim").alias("rival_sim"),
    )
    return write_partitioned_table(message_decisions, output_path, "label")


@job("messages", "exemplars", "lexicon", "online_types")
def label_vote(spark: SparkSession, source: Source) -> DataFrame:
    """Label each message by a similarity-weighted vote of its top three exemplars.

    Voting reduces the impact of a single mislabelled exemplar. Exemplars that share only one word with the
    message are excluded, and ties go to the label with the better-ranked exemplar.
    """
    context = LexicalMatchContext(Inputs(spark, source))
    vote_sort_key = struct(
        -quantize_score("vote_sim"), "best_rank", "label", "vote_sim", "n_votes"
    )
    winners = (
        context.index.pairs(context.texts, best=N_SLOTS)
        .where("n_shared >= 2")
        .groupBy("text_id", "label")
        .agg(
            F.sum("sim").alias("vote_sim"),
            count("*").cast("int").alias("n_votes"),
            F.min("match_rank").alias("best_rank"),
        )
        .groupBy("text_id")
        .agg(
            F.min(vote_sort_key).alias("winner"),
            F.sum("n_votes").cast("int").alias("n_voters"),
        )
    )
    labelled_messages = context.corpus.attach(winners)
    return labelled_messages.select(
        *MESSAGE_KEY, "winner.label", "winner.vote_sim", "winner.n_votes", "n_voters"
    )


@job("messages", "message_edits", "exemplars", "lexicon", "online_types")
def flag_changing_edits(
    spark: SparkSession, source: Source, *, threshold: float = LEXICAL_THRESHOLD
) -> DataFrame:
    """Find edits that evade moderation: message IDs with both a flagged and an unflagged version.

    Versions come from the union of the messages and the edit log, and both contribute to the word weights.
    Returns the earliest flagged version per ID, with the first flagged and unflagged timestamps. `slipped_in`
    is true if the unflagged version came first (abuse was edited in) and false otherwise (abuse was edited
    out). Rows with a null `sent_at` cannot be ordered and are excluded from the comparison.
    """
    inputs = Inputs(spark, source)
    lookups = {
        name: inputs.raw(name) for name in ("exemplars", "lexicon", "online_types")
    }
    combined = Inputs(
        spark,
        lookups
        | {"messages": inputs.raw("messages").unionByName(inputs.raw("message_edits"))},
    )
    context = LexicalMatchContext(
        combined, per_message=[F.min("sent_at").alias("flagged_at")]
    )
    flagged = context.corpus.attach(
        context.index.flagged(context.texts, threshold)
    ).where("flagged_at IS NOT NULL")
    flagged = checkpoint(flagged.select(*MESSAGE_KEY, "text_id", "label", "flagged_at"))
    unflagged = (
        with_text_id(
            bloom_prefilter(
                combined.messages.where("sent_at IS NOT NULL"), flagged, MESSAGE_ID
            )
        )
        .groupBy(*MESSAGE_ID, "text_id")
        .agg(F.min("sent_at").alias("sent_at"))
        .join(flagged, [*MESSAGE_ID, "text_id"], "anti")
        .groupBy(*MESSAGE_ID)
        .agg(F.min("sent_at").alias("unflagged_at"))
    )
    return (
        flagged.groupBy(*MESSAGE_ID)
        .agg(F.min(struct("flagged_at", "words", "label")).alias("first"))
        .join(unflagged, list(MESSAGE_ID))
        .select(
            *MESSAGE_ID,
            "first.words",
            "first.label",
            "first.flagged_at",
            "unflagged_at",
        )
        .withColumn("slipped_in", col("unflagged_at") < col("flagged_at"))
    )
