"""Exemplar set reduction using greedy set cover."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    min_by,
    row_number,
    sort_array,
)

from chatsieve.functions.scores import LEXICAL_THRESHOLD, is_abusive
from chatsieve.jobs import job
from chatsieve.operators.lexical import LexicalMatchContext
from chatsieve.operators.side_table import SideTable
from chatsieve.sources.inputs import Inputs, Source
from chatsieve.sources.schemas import empty_dataframe
from chatsieve.sources.workspace import checkpoint


def _build_coverage_groups(context: LexicalMatchContext, threshold: float) -> DataFrame:
    """Group flagged messages by their covering exemplars, returning `n_messages` per `group` and `exemplar_id`."""
    best_label = min_by("label", "match_rank").over(Window.partitionBy("text_id"))
    return (
        context.index.pairs(context.texts, threshold)
        .withColumn("covers", (col("label") == best_label) & is_abusive())
        .where("covers")
        .groupBy("text_id")
        .agg(sort_array(collect_list("exemplar_id")).alias("covered_by"))
        .join(context.texts, "text_id")
        .groupBy("covered_by")
        .agg(F.min("text_id").alias("group"), F.sum("n_messages").alias("n_messages"))
        .select("group", "n_messages", explode("covered_by").alias("exemplar_id"))
    )


def _compute_marginal_gains(coverage: DataFrame) -> SideTable:
    return SideTable.of(
        coverage.groupBy("exemplar_id").agg(F.sum("n_messages").alias("n_new"))
    )


def _greedy_set_cover(uncovered: DataFrame) -> DataFrame:
    """Run greedy set cover and return the `exemplar_id` and marginal gain `n_new` of each selected exemplar.

    Each iteration can select many exemplars. One that ranks first in all its uncovered groups would be selected
    before any other that covers those groups, so it can be selected immediately with its current gain.
    """
    selections = [
        empty_dataframe(uncovered.sparkSession, "exemplar_id BIGINT, n_new BIGINT")
    ]
    group_window = Window.partitionBy("group")
    while (gains := _compute_marginal_gains(uncovered)).n_rows:
        rank = row_number().over(group_window.orderBy(desc("n_new"), "exemplar_id"))
        ranked = gains.join_onto(uncovered, "exemplar_id").withColumn("place", rank)
        top_ranked = (
            ranked.groupBy("exemplar_id", "n_new")
            .agg(F.max("place").alias("worst"))
            .where("worst = 1")
        )
        selected = SideTable.of(top_ranked.drop("worst"))
        coverage_status = selected.join_onto(
            uncovered, "exemplar_id", "left"
        ).withColumn("taken", F.max("n_new").over(group_window))
        uncovered = checkpoint(
            coverage_status.where("taken IS NULL").select(*uncovered.columns)
        )
        selections.append(selected.rows)
    return reduce(DataFrame.union, selections)


@job("messages", "exemplars", "lexicon", "online_types")
def condense_exemplars(
    spark: SparkSession, source: Source, *, threshold: float = LEXICAL_THRESHOLD
) -> DataFrame:
    """Select a small set of exemplars per abuse type that still covers every flagged message.

    An exemplar covers the messages that are flagged with its label and score at least `threshold` against it. The
    exemplar covering the most uncovered messages is selected next, with ties broken by the smaller text.
    `cumulative_share` shows how much coverage is lost by stopping early.
    """
    context = LexicalMatchContext(Inputs(spark, source))
    coverage = checkpoint(_build_coverage_groups(context, threshold))
    selected = _greedy_set_cover(coverage).join(
        _compute_marginal_gains(coverage).rows.toDF("exemplar_id", "n_covered"),
        "exemplar_id",
    )
    label_window = Window.partitionBy("label")
    cumulative_window = label_window.orderBy(desc("n_new"), "exemplar_id")
    return context.exemplars.join_onto(selected, "exemplar_id").select(
        "label",
        row_number().over(cumulative_window).alias("pick_no"),
        "exemplar_words",
        "n_covered",
        "n_new",
        (
            F.sum("n_new").over(cumulative_window) / F.sum("n_new").over(label_window)
        ).alias("cumulative_share"),
    )
