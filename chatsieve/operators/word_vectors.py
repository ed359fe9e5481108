"""Word vector lookup and mean-pooled text embeddings."""

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    flatten,
    lit,
    size,
    transform,
)

from chatsieve.functions import dense
from chatsieve.functions.text import explode_words, tokens
from chatsieve.functions.vectors import is_finite, vector_sum
from chatsieve.operators.side_table import SideTable, broadcast_limit
from chatsieve.operators.word_list import aggregate_hits

PRETRAINED_DIMENSION = 32

# Word vectors are broadcast as one dense matrix, which is much cheaper than a join hash table of the same data.
MATRIX_LIMIT_SETTING = "spark.chatsieve.wordMatrixBytes"
DEFAULT_MATRIX_LIMIT = 512 << 20
# Estimated size of a row excluding its vector values, allowing for a long word.
_WORD_BYTES = 128


class WordVectors:
    """Maps each `word` to a float `vector`. Sums and means are computed in double precision.

    Attributes:
        table: vectors for all words.
        common: vectors that are broadcast to every Python worker as a matrix, provided they are `small`.
        rare: the remaining vectors, which are joined to the texts containing their words; None if there are none.
    """

    def __init__(self, rows: DataFrame, dimension: int):
        max_bytes = int(
            rows.sparkSession.conf.get(MATRIX_LIMIT_SETTING, str(DEFAULT_MATRIX_LIMIT))
        )
        self.table = SideTable.of(
            rows.selectExpr("word", "CAST(vector AS ARRAY<FLOAT>) AS vector"), max_bytes
        )
        self.common = self.table
        self.rare = None
        self.dimension = dimension

    @classmethod
    def learned(cls, rows: DataFrame, dimension: int) -> "WordVectors":
        """Build from materialized rows with `n_occurrences`.

        The vocabulary grows with the corpus, so only the most frequent words are broadcast.
        """
        vectors = cls(rows, dimension)
        max_broadcast_words = broadcast_limit(rows.sparkSession) // (
            4 * dimension + _WORD_BYTES
        )
        if vectors.table.n_rows > max_broadcast_words > 0:
            (frequency_cutoff,) = (
                rows.select("n_occurrences")
                .orderBy(desc("n_occurrences"))
                .offset(max_broadcast_words)
                .first()
            )
            is_common = col("n_occurrences") > frequency_cutoff
            vectors.common = cls(rows.where(is_common), dimension).table
            vectors.rare = rows.where(~is_common).selectExpr(
                "word", "CAST(vector AS ARRAY<FLOAT>) AS vector"
            )
        return vectors

    @classmethod
    def pretrained(
        cls, rows: DataFrame, dimension: int = PRETRAINED_DIMENSION
    ) -> "WordVectors":
        """Build from `word` and `vec` columns, keeping only vectors of length `dimension` whose values are all finite."""
        valid_rows = rows.where((size("vec") == dimension) & is_finite("vec"))
        return cls(valid_rows.withColumnRenamed("vec", "vector"), dimension)

    @cached_property
    def shared(self) -> Broadcast:
        """Broadcast variable with the `common` words and their vector matrix. Requires `common` to be `small`."""
        table = self.common.to_arrow("word", "vector")
        matrix = dense.as_matrix(table["vector"], self.dimension, np.float32)
        return self.table.rows.sparkSession.sparkContext.broadcast(
            (table["word"].combine_chunks(), matrix)
        )

    def with_rare_vectors(self, texts: DataFrame) -> DataFrame:
        """Add `rare_vectors`, the concatenated vectors of rare tokens, to distinct texts. No-op if `rare` is None."""
        if self.rare is None:
            return texts
        unmatched_tokens = self.common.select("word").join_onto(
            texts.select("text_id", explode_words(tokens())), "word", "anti"
        )
        vectors_per_text = (
            unmatched_tokens.join(self.rare, "word")
            .groupBy("text_id")
            .agg(collect_list("vector").alias("rare_vectors"))
        )
        flattened_vectors = coalesce(flatten("rare_vectors"), array())
        return texts.join(vectors_per_text, "text_id", "left").withColumn(
            "rare_vectors", flattened_vectors
        )

    def embed(self, rows: DataFrame) -> DataFrame:
        """Add `n_tokens`, `n_known` and `vector`, the mean over all tokens of `words`.

        Out-of-vocabulary tokens count as zero vectors.
        """
        with_token_counts = rows.withColumn("n_tokens", size(tokens()))
        can_broadcast_all = self.common.small and self.rare is None
        return (
            self._embed_in_tasks(with_token_counts)
            if can_broadcast_all
            else self._embed_by_join(with_token_counts)
        )

    def _embed_in_tasks(self, rows: DataFrame) -> DataFrame:
        words_broadcast = self.shared
        dimension = self.dimension

        @arrow_udf("n_known INT, vector ARRAY<DOUBLE>")
        def compute_mean_vector(texts: pa.Array, n_tokens: pa.Array) -> pa.Array:
            sums, n_known = dense.sum_token_vectors(texts, *words_broadcast.value)
            means = sums / np.maximum(np.asarray(n_tokens), 1)[:, None]
            vectors = dense.as_list_array(
                pa.array(means.ravel()), np.full(len(texts), dimension)
            )
            return pa.StructArray.from_arrays(
                [pa.array(n_known, pa.int32()), vectors], ["n_known", "vector"]
            )

        return rows.withColumn("mean", compute_mean_vector("words", "n_tokens")).select(
            *rows.columns, "mean.*"
        )

    def _embed_by_join(self, rows: DataFrame) -> DataFrame:
        n_known = count("*").cast("int").alias("n_known")
        with_sums = aggregate_hits(
            rows, self.table.rows, n_known, vector_sum("vector").alias("sums")
        )
        mean = transform("sums", lambda value: value / col("n_tokens"))
        vector = coalesce(mean, array_repeat(lit(0.0), self.dimension))
        return with_sums.fillna({"n_known": 0}).select(
            *rows.columns, "n_known", vector.alias("vector")
        )
