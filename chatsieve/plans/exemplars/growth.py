"""Jobs that derive new exemplars from moderator verdicts and reworded campaign messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, desc, lit, min_by, struct, when

from chatsieve.functions.clock import utc_date
from chatsieve.functions.scores import (
    LEXICAL_THRESHOLD,
    LOOK_ALIKE_SUFFIX,
    is_abusive,
    meets_threshold,
)
from chatsieve.jobs import job
from chatsieve.operators.corpus import n_accounts
from chatsieve.operators.evaluation import build_evaluation_inputs
from chatsieve.operators.lexical import (
    LexicalIndex,
    LexicalMatchContext,
    index_by_lexicon,
    overlap_sort_key,
)
from chatsieve.operators.ranking import top_k_rows_per_group
from chatsieve.operators.reviews import is_cleared, latest_review
from chatsieve.sources.inputs import Inputs, Source
from chatsieve.sources.outputs import write_table
from chatsieve.sources.schemas import empty_dataframe
from chatsieve.sources.workspace import checkpoint, resolve_new_output_folder

_PROMOTION_SCHEMA = "words STRING, label STRING, round_no INT, parent_words STRING, sim DOUBLE, n_accounts BIGINT"


def merge_exemplars(exemplars: DataFrame, new_exemplars: DataFrame) -> DataFrame:
    """Append exemplars whose (label, words) key is not already present. The merge is idempotent."""
    return exemplars.unionByName(
        new_exemplars.join(exemplars, ["label", "words"], "anti")
    )


@job("messages", "exemplars", "lexicon", "online_types", "reviews")
def promote_reviewed_exemplars(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    threshold: float = LEXICAL_THRESHOLD,
) -> DataFrame:
    """Write a new exemplar table that incorporates moderator verdicts.

    False negatives and mislabelled abuse (`missed`) become exemplars labelled with their verdict. False positives
    (`false_alarm`) become benign look-alikes of the predicted label. Only each text's latest review is used.
    """
    output_dir = resolve_new_output_folder(spark, output)
    inputs = Inputs(spark, source)
    reviewed_corpus, index = build_evaluation_inputs(inputs)
    texts = reviewed_corpus.texts(latest_review())
    predicted = col("label")
    verdict = col("review.verdict")
    cleared = is_cleared()
    new_exemplars = (
        texts.join(index.flagged(texts, threshold), "text_id", "left")
        .where(
            when(cleared, predicted.isNotNull()).otherwise(
                ~predicted.eqNullSafe(verdict)
            )
        )
        .select(
            when(cleared, concat(predicted, lit(LOOK_ALIKE_SUFFIX)))
            .otherwise(verdict)
            .alias("label"),
            "words",
            when(cleared, "false_alarm").otherwise("missed").alias("origin"),
            utc_date("review.reviewed_at").alias("added_on"),
        )
    )
    existing_exemplars = inputs.exemplars.groupBy("label", "words").agg(
        lit("existing").alias("origin"), F.min("added_on").alias("added_on")
    )
    return write_table(merge_exemplars(existing_exemplars, new_exemplars), output_dir)


def _update_best_matches(best_matches: DataFrame, new_matches: DataFrame) -> DataFrame:
    """Return the top-ranked match for each text across its current and new matches."""
    best_match = min_by(struct(*best_matches.columns), overlap_sort_key()).alias(
        "better"
    )
    return (
        best_matches.unionByName(new_matches)
        .groupBy("text_id")
        .agg(best_match)
        .select("better.*")
    )


@job("messages", "exemplars", "lexicon", "online_types")
def exemplar_bootstrap(
    spark: SparkSession,
    source: Source,
    *,
    passes: int = 3,
    per_label: int = 10,
    threshold: float = LEXICAL_THRESHOLD,
    too_close: float = 0.8,
) -> DataFrame:
    """Track reworded campaigns by iteratively promoting texts to exemplars and rematching.

    For each abuse type, a pass promotes the strong matches sent by the most accounts, excluding near-duplicates
    whose similarity reaches `too_close`. Returns the promoted texts with their pass (`round_no`) and matched
    exemplar. Later passes score only against the newly promoted texts and reuse the original word weights.
    """
    context = LexicalMatchContext(Inputs(spark, source))
    texts = checkpoint(context.corpus.texts(n_accounts()))

    def find_strong_matches(index: LexicalIndex) -> DataFrame:
        return texts.join(index.best(texts, threshold), "text_id")

    seed_texts = context.index.exemplars.rows.select("exemplar_words")
    best_matches = find_strong_matches(context.index)
    promotions = empty_dataframe(spark, _PROMOTION_SCHEMA)
    for round_no in range(1, passes + 1):
        best_matches = checkpoint(best_matches)
        seen = promotions.select("words").union(seed_texts)
        eligible = best_matches.where(
            is_abusive() & ~meets_threshold("sim", too_close)
        ).join(seen, "words", "anti")
        promoted = checkpoint(
            top_k_rows_per_group(
                eligible, per_label, ["label"], [desc("n_accounts"), "words"], "place"
            )
        )
        promotions = promotions.union(
            promoted.select(
                "words", "label", lit(round_no), "exemplar_words", "sim", "n_accounts"
            )
        )
        if round_no < passes:
            new_exemplars = index_by_lexicon(
                promoted.select("label", "words"), context.lexicon
            )
            best_matches = _update_best_matches(
                best_matches,
                find_strong_matches(LexicalIndex(new_exemplars, context.weights)),
            )
    return promotions
