"""Reports on the manually curated word lists: what they match, and which entries are unused or harmful."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_position,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    size,
    try_divide,
    when,
    zeroifnull,
)

from chatsieve.functions.scores import LEXICAL_THRESHOLD
from chatsieve.functions.text import explode_words, count_occurrences, tokens
from chatsieve.jobs import job
from chatsieve.operators.corpus import deduplicate_messages
from chatsieve.operators.lexical import LexicalMatchContext
from chatsieve.operators.obvious_words import ObviousWords
from chatsieve.operators.reviews import is_cleared, with_review
from chatsieve.operators.word_list import WordList
from chatsieve.sources.inputs import Inputs, Source
from chatsieve.sources.schemas import MESSAGE_KEY
from chatsieve.sources.workspace import checkpoint_with_count


@job("messages", "obvious_words", "lexicon")
def keyword_hits(spark: SparkSession, source: Source) -> DataFrame:
    """List the obvious words in each message, including messages that the lexicon filter excludes from matching."""
    inputs = Inputs(spark, source)
    obvious_words = ObviousWords(inputs.obvious_words)
    messages = WordList(inputs.lexicon).find(
        deduplicate_messages(obvious_words.words.holding(inputs.messages)),
        "lexicon_words",
    )
    return obvious_words.hits(messages.withColumn("tokens", tokens())).select(
        *MESSAGE_KEY,
        "word",
        "label",
        count_occurrences(col("word"), "tokens").alias("n_occurrences"),
        array_position("tokens", col("word")).cast("int").alias("first_position"),
        (size("lexicon_words") > 0).alias("reaches_matching"),
    )


@job("messages", "obvious_words", "reviews")
def obvious_word_precision(spark: SparkSession, source: Source) -> DataFrame:
    """Measure each obvious word's precision against moderator verdicts to identify unreliable entries.

    Of the reviewed messages containing the word, `n_confirmed` have its label as their verdict and `n_clean`
    were cleared. `precision_rate` is null if no reviewed message contains the word.
    """
    inputs = Inputs(spark, source)
    obvious_words = ObviousWords(inputs.obvious_words)
    messages, n_messages = checkpoint_with_count(
        deduplicate_messages(obvious_words.words.holding(inputs.messages))
    )
    return (
        obvious_words.hits(with_review(messages, inputs.reviews, "inner", n_messages))
        .unionByName(obvious_words.labels.rows, allowMissingColumns=True)
        .groupBy("word", "label")
        .agg(
            count("review").alias("n_judged"),
            count_if(col("review.verdict") == col("label")).alias("n_confirmed"),
            count_if(is_cleared()).alias("n_clean"),
        )
        .withColumn("precision_rate", try_divide("n_confirmed", "n_judged"))
    )


@job("messages", "exemplars", "lexicon", "online_types", "obvious_words")
def word_list_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Validate the curated lists against each other and the corpus, and report unused or ambiguous entries."""
    inputs = Inputs(spark, source)
    lexicon = WordList(inputs.lexicon)

    def find_unused_words(texts: DataFrame) -> DataFrame:
        return lexicon.rows.join(
            lexicon.postings(texts).select("word").distinct(), "word", "anti"
        )

    def find_label_conflicts(df: DataFrame, key_col: str) -> DataFrame:
        return (
            df.groupBy(key_col)
            .agg((F.min("label") != F.max("label")).alias("many"))
            .where("many")
            .select(key_col)
        )

    used_labels = inputs.exemplars.select("label").union(
        inputs.obvious_words.select("label")
    )
    violations = {
        "lexicon_not_in_messages": find_unused_words(inputs.messages),
        "lexicon_not_in_exemplars": find_unused_words(inputs.exemplars),
        "obvious_not_in_lexicon": inputs.obvious_words.select("word").subtract(
            inputs.lexicon
        ),
        "obvious_many_labels": find_label_conflicts(inputs.obvious_words, "word"),
        "label_not_online": used_labels.subtract(inputs.online_types),
        "online_without_exemplars": inputs.online_types.subtract(
            inputs.exemplars.select("label")
        ),
        "exemplar_unreachable": lexicon.lacking(
            inputs.exemplars.select("words")
        ).distinct(),
        "exemplar_many_labels": find_label_conflicts(inputs.exemplars, "words"),
    }
    tagged_dfs = (
        df.select(lit(check_name), "*") for check_name, df in violations.items()
    )
    return reduce(DataFrame.union, tagged_dfs).toDF("problem", "item")


@job("messages", "exemplars", "lexicon", "online_types")
def lexicon_word_yield(
    spark: SparkSession, source: Source, *, threshold: float = LEXICAL_THRESHOLD
) -> DataFrame:
    """Count the messages each lexicon word selects for matching and the flags that depend on it.

    `n_sole` counts the flags whose best match shares no other lexicon word with the message. These flags
    could be lost if the word were removed.
    """
    match_context = LexicalMatchContext(Inputs(spark, source))
    n_messages = col("n_messages")
    count_exprs = {
        "n_messages": n_messages,
        "n_flagged": when(isnotnull("label"), n_messages),
        "n_sole": when(col("shared") == array("word"), n_messages),
    }
    return (
        match_context.lexicon.find(match_context.texts, "found")
        .join(
            match_context.index.flagged(match_context.texts, threshold),
            "text_id",
            "left",
        )
        .withColumn("shared", array_intersect("found", tokens("exemplar_words")))
        .select("n_messages", "label", "shared", explode_words(array_distinct("found")))
        .unionByName(match_context.lexicon.rows, allowMissingColumns=True)
        .groupBy("word")
        .agg(
            *(zeroifnull(F.sum(expr)).alias(name) for name, expr in count_exprs.items())
        )
        .withColumn("flagged_share", try_divide("n_flagged", "n_messages"))
    )
