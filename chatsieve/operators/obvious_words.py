"""Lookup of obvious words: keywords that directly indicate a single abuse type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsieve.operators.side_table import SideTable
from chatsieve.operators.word_list import WordList


class ObviousWords:
    """Holds the `words` set and the `labels` lookup table. A word with several labels maps to the minimum `label`."""

    def __init__(self, rows: DataFrame):
        self.labels = SideTable.of(
            rows.groupBy("word").agg(F.min("label").alias("label"))
        )
        self.words = WordList(rows)

    def hits(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per distinct obvious token in `words`, adding that `word` and its `label`."""
        return self.labels.join_onto(self.words.postings(df), "word")
