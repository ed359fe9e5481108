"""Candidate generation for both matchers: an inverted-index join of texts to exemplars that share an indexed word."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_distinct, collect_list, flatten

from chatsieve.functions.text import distinct_tokens
from chatsieve.operators.side_table import SideTable
from chatsieve.operators.skew import SaltedJoin


def find_candidates(
    texts: DataFrame, postings: SideTable, *aggregates: Column
) -> DataFrame:
    """Return `candidates` for each `text_id`: the distinct ids of the exemplars indexed under any of its words.

    `postings` has `word`, `exemplar_id` and any columns that depend only on the word. A null id adds a word
    to the vocabulary without indexing it. The aggregates run over a text's distinct in-vocabulary words, and
    may also use `n_words`, its total number of distinct tokens.

    Small postings are broadcast as one posting list per word, giving a single row per text with no shuffle
    of text-exemplar pairs. Large postings are joined as rows, with frequent words salted, giving one row per
    candidate so that array sizes do not grow with the number of exemplars.
    """
    tokenized = texts.select("text_id", distinct_tokens().alias("tokens"))
    # Use explode_outer: with plain explode, Spark would tokenize each text again to check that the array is non-empty.
    text_words = tokenized.selectExpr(
        "text_id", "size(tokens) AS n_words", "explode_outer(tokens) AS word"
    )
    vocabulary = postings.rows.drop("exemplar_id")
    if postings.small:
        posting_lists = postings.rows.groupBy(*vocabulary.columns).agg(
            collect_list("exemplar_id").alias("holders")
        )
        candidates = array_distinct(flatten(collect_list("holders"))).alias(
            "candidates"
        )
        return (
            postings.reshaped(posting_lists)
            .join_onto(text_words, "word")
            .groupBy("text_id")
            .agg(candidates, *aggregates)
        )

    salted_join = SaltedJoin(text_words, ["word"])
    pairs = (
        salted_join.join(postings.rows.where("exemplar_id IS NOT NULL"))
        .select("text_id", "exemplar_id")
        .distinct()
    )
    candidates_df = pairs.select("text_id", array("exemplar_id").alias("candidates"))
    if not aggregates:
        return candidates_df
    return candidates_df.join(
        salted_join.join(vocabulary.distinct()).groupBy("text_id").agg(*aggregates),
        "text_id",
    )
