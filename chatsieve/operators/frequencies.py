"""Term frequencies and the word weights derived from them."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from chatsieve.functions.scores import importance_score, lexicon_weight
from chatsieve.functions.text import explode_words, is_row_sentinel, tokens
from chatsieve.operators.side_table import SideTable
from chatsieve.operators.word_list import WordList


def compute_corpus_frequencies(messages: DataFrame) -> DataFrame:
    """Compute the term frequency `corpus_tf` of each `word`."""
    return (
        messages.select(explode_words(tokens()))
        .groupBy("word")
        .agg(F.count("*").alias("corpus_tf"))
    )


def with_unit_counts(messages: DataFrame) -> DataFrame:
    """Project unaggregated rows to the schema of `Corpus.counts`, with `n_rows` set to 1."""
    return messages.selectExpr("words", "1L AS n_rows")


def is_under_cap(cap: int) -> Column:
    return col("corpus_tf").between(1, cap - 1)


@dataclass(frozen=True)
class WordFrequencies:
    """Term frequencies of a vocabulary in the exemplars and in the messages.

    Attributes:
        table: `word`, `exemplar_tf` and `corpus_tf` for the vocabulary words that occur in an exemplar.
        n_rows: the number of message rows, as a literal.
    """

    table: SideTable
    n_rows: Column

    @classmethod
    def count(
        cls, counts: DataFrame, exemplars: DataFrame, vocabulary: WordList
    ) -> "WordFrequencies":
        """Count frequencies in one pass, shuffling only vocabulary words.

        `counts` has `words` and `n_rows`, the number of input rows that each entry represents.
        """
        texts = counts.selectExpr(
            "coalesce(words, '') AS words", "0L AS exemplar_tf", "n_rows AS corpus_tf"
        )
        texts = texts.union(
            exemplars.selectExpr("words", "1L AS exemplar_tf", "0L AS corpus_tf")
        )
        observation = Observation()
        is_total = is_row_sentinel()
        table = SideTable.of(
            vocabulary.find(texts, "found")
            .select(
                explode_words("found", and_row_mark=True), "exemplar_tf", "corpus_tf"
            )
            .groupBy("word")
            .agg(
                F.sum("exemplar_tf").alias("exemplar_tf"),
                F.sum("corpus_tf").alias("corpus_tf"),
            )
            .observe(
                observation, F.max(when(is_total, col("corpus_tf"))).alias("n_rows")
            )
            .where(~is_total)
            .where("exemplar_tf > 0")
        )
        return cls(table, lit(observation.get["n_rows"] or 0).cast("long"))

    def narrowed_to(self, vocabulary: WordList) -> "WordFrequencies":
        return WordFrequencies(
            self.table.reshaped(vocabulary.listed(self.table.rows)), self.n_rows
        )

    def under_cap(self, cap: int) -> DataFrame:
        """Return the words that occur in the messages at least once but fewer than `cap` times."""
        return self.table.rows.where(is_under_cap(cap)).select("word")

    def weights(self) -> SideTable:
        """Compute the `weight` of each lexicon word that occurs in both exemplars and messages.

        `unit_weight` is the weight divided by the minimum weight.
        """
        max_tf_row = self.table.rows.orderBy(desc("exemplar_tf")).first()
        relative_tf = col("exemplar_tf") / (max_tf_row.exemplar_tf if max_tf_row else 1)
        weight = lexicon_weight(relative_tf, col("corpus_tf"), self.n_rows)
        weights = self.table.rows.where("corpus_tf > 0").withColumn("weight", weight)
        min_weight_row = weights.orderBy("weight").first()
        unit_weight = col("weight") / (min_weight_row.weight if min_weight_row else 1.0)
        return self.table.reshaped(weights.withColumn("unit_weight", unit_weight))


def build_exemplar_vocabulary(exemplars: DataFrame) -> WordList:
    return WordList(exemplars.select(explode_words(tokens())).distinct())


def compute_exemplar_word_frequencies(
    messages: DataFrame, exemplars: DataFrame
) -> WordFrequencies:
    return WordFrequencies.count(
        with_unit_counts(messages), exemplars, build_exemplar_vocabulary(exemplars)
    )


def word_weights(
    counts: DataFrame, exemplars: DataFrame, lexicon: WordList
) -> SideTable:
    """Compute `weight` and `unit_weight` for the lexicon words over the messages that `counts` represents."""
    return WordFrequencies.count(counts, exemplars, lexicon).weights()


def compute_label_frequencies(exemplars: DataFrame) -> DataFrame:
    """Compute `exemplar_tf` per `label` and `word`, and `relative_tf`, its ratio to the label's maximum."""
    return (
        exemplars.select("label", explode_words(tokens()))
        .groupBy("label", "word")
        .agg(F.count("*").alias("exemplar_tf"))
        .withColumn(
            "relative_tf",
            col("exemplar_tf") / F.max("exemplar_tf").over(Window.partitionBy("label")),
        )
    )


def with_importance(label_frequencies: DataFrame, n_rows: Column) -> DataFrame:
    """Add `weight` to the output of `compute_label_frequencies`, which must already be joined with `corpus_tf`."""
    return label_frequencies.withColumn(
        "weight", importance_score(col("relative_tf"), col("corpus_tf"), n_rows)
    )


def compute_keyword_weights(exemplars: DataFrame, messages: DataFrame) -> DataFrame:
    """Weight each label's words by their frequency within the label and their rarity in the messages."""
    frequencies = compute_exemplar_word_frequencies(messages, exemplars)
    joined = compute_label_frequencies(exemplars).join(
        frequencies.table.select("word", "corpus_tf").for_join(), "word"
    )
    return with_importance(joined, frequencies.n_rows).select(
        "label", "word", "exemplar_tf", "corpus_tf", "weight"
    )
