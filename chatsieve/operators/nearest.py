"""Exact nearest neighbour search between two tables of word vectors."""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence

from chatsieve.functions import dense
from chatsieve.functions.scores import quantize_score
from chatsieve.functions.vectors import is_nonzero
from chatsieve.operators.ranking import top_k_rows_per_group
from chatsieve.sources.workspace import checkpoint_with_count

BLOCK_ROWS = 4_096


def _assign_blocks(
    words: DataFrame, block_rows: int
) -> tuple[DataFrame, Column, Column]:
    """Return the words with nonzero vectors, a block id column, and a column that explodes to all block ids."""
    nonzero_words, n_rows = checkpoint_with_count(
        words.select("word", "vector").where(is_nonzero())
    )
    n_blocks = max(1, ceil(n_rows / block_rows))
    return (
        nonzero_words,
        pmod(F.hash("word"), n_blocks),
        explode(sequence(lit(0), lit(n_blocks - 1))),
    )


def nearest_words(
    words: DataFrame, candidates: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return the `k` nearest candidates per `word` by cosine similarity, as `neighbour_rank`, `neighbour` and `sim`.

    Intended for cases where one side is small. Both sides are split into blocks of bounded size. Each task
    multiplies two blocks and emits only the top matches per word, so the cross join is never materialized as rows.
    """

    def find_block_top_k(left: pa.Table, right: pa.Table) -> pa.Table:
        row_indices = col_indices = np.empty(0, np.int64)
        sims = np.empty((0, 0))
        if len(left) and len(right):
            dimension = len(left["vector"][0])
            word_matrix = dense.normalize_rows(
                dense.as_matrix(left["vector"], dimension)
            )
            candidate_matrix = dense.normalize_rows(
                dense.as_matrix(right["neighbour_vector"], dimension)
            )
            sims = (word_matrix @ candidate_matrix.T).clip(-1, 1)
            scores = dense.quantize_scores(sims)
            kth = -min(k, len(right))
            row_indices, col_indices = np.nonzero(
                scores >= np.partition(scores, kth, axis=1)[:, [kth]]
            )
        arrays = [
            left["word"].take(row_indices),
            right["neighbour"].take(col_indices),
            sims[row_indices, col_indices],
        ]
        return pa.table(arrays, names=["word", "neighbour", "sim"])

    words, word_block, all_word_blocks = _assign_blocks(words, block_rows)
    candidates, candidate_block, all_candidate_blocks = _assign_blocks(
        candidates, block_rows
    )
    left = words.withColumns({"across": word_block, "down": all_candidate_blocks})
    right = candidates.withColumns({"across": all_word_blocks, "down": candidate_block})
    right = right.withColumnsRenamed(
        {"word": "neighbour", "vector": "neighbour_vector"}
    )
    block_pairs = left.groupBy("across", "down").cogroup(
        right.groupBy("across", "down")
    )
    block_top_k = block_pairs.applyInArrow(
        find_block_top_k, "word STRING, neighbour STRING, sim DOUBLE"
    )
    nearest = top_k_rows_per_group(
        block_top_k,
        k,
        ["word"],
        [quantize_score("sim").desc(), "neighbour"],
        "neighbour_rank",
    )
    return nearest.select("word", "neighbour_rank", "neighbour", "sim")
