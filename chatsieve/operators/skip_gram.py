"""Model-parallel training of skip-gram word vectors. The model is partitioned across the cluster and never collected.

Words are hashed into blocks, and every word has both a word vector and a context vector. In each step a task loads
one word block and one context block and trains only on the pairs between them, so no two tasks update the same
vector. The context blocks then rotate by one until all block pairs are covered. A word frequent enough to skew its
block is split into replicas in consecutive blocks, which share its occurrences and are averaged after training.
(Gemulla et al., "Large-scale matrix factorization with distributed stochastic gradient descent", 2011.)
"""

from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial
from itertools import pairwise, product
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    collect_list,
    explode,
    expr,
    least,
    lit,
    pmod,
    posexplode,
    shiftright,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from chatsieve.functions import dense
from chatsieve.functions.pair_packing import (
    pack_pairs_by_block,
    unpack_and_sort_pairs,
    rebatch_texts,
)
from chatsieve.functions.skip_gram_steps import (
    WINDOW,
    init_vectors,
    train_pairs,
    window_pairs,
    compute_context_windows,
)
from chatsieve.functions.text import tokens
from chatsieve.operators.frequencies import compute_corpus_frequencies
from chatsieve.sources.outputs import write_partitioned_table, write_table
from chatsieve.sources.workspace import (
    checkpoint,
    checkpoint_with_metrics,
    resolve_new_output_folder,
    scratch_folder,
    eager_shuffle_cleanup,
)

LEARNED_DIMENSION = 300
LEARNING_RATE = 0.025
MIN_OCCURRENCES = 5
NOISE_POWER = 0.75
TRAINING_PARALLELISM = 4

# Target sizes per task. A larger corpus is split into more blocks; no data is dropped.
_WORDS_PER_BLOCK = 50_000
_PAIRS_PER_TASK = 8_000_000

# Maximum fraction of a block's tokens that a single replica may account for.
_REPLICA_SHARE = 1 / 8
# Larger batches pack into fewer bytes per pair.
_TOKENS_AT_ONCE = 1_000_000

_REPLICA_SCHEMA = (
    "word STRING, id LONG, n_occurrences LONG, n_replicas LONG, is_context BOOLEAN"
)
_VECTOR_BATCH_SIZE = 4_096


def _base_word_id(word: Column | str) -> Column:
    return shiftright(xxhash64(word), 1)


def _mean_vector(vectors: Column) -> Column:
    def accumulate_mean(acc: Column, vector: Column) -> Column:
        return zip_with(
            acc,
            vector,
            lambda total, value: total + (value / size(vectors)).cast("float"),
        )

    zeros = array_repeat(lit(0).cast("float"), size(vectors[0]))
    return when(size(vectors) == 1, vectors[0]).otherwise(
        aggregate(vectors, zeros, accumulate_mean)
    )


def _build_block_pairs(
    texts: DataFrame, replicated_words: pa.Table, n_blocks: int
) -> DataFrame:
    """Build packed `pairs` of word and context ids, keyed by the word's `block` and the context's offset, `shift`."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_texts(batches, _TOKENS_AT_ONCE):
            ids = pc.list_flatten(batch["ids"])
            lengths = pc.list_value_length(batch["ids"]).cast(pa.int64())
            n_replicas = (
                replicated_words["n_replicas"]
                .take(pc.index_in(ids, replicated_words["id"]))
                .fill_null(1)
            )
            ids, before, after = compute_context_windows(
                *map(np.asarray, (ids, n_replicas, lengths, batch["row_hash"]))
            )
            if block_pairs := list(
                pack_pairs_by_block(ids, n_blocks, partial(window_pairs, before, after))
            ):
                word_blocks, context_blocks, packed_pairs = map(
                    list, zip(*block_pairs, strict=True)
                )
                shifts = np.subtract(context_blocks, word_blocks) % n_blocks
                yield pa.record_batch(
                    [shifts, word_blocks, packed_pairs], ["shift", "block", "pairs"]
                )

    encoded_texts = texts.select(
        transform(tokens(), _base_word_id).alias("ids"), xxhash64("*").alias("row_hash")
    )
    return encoded_texts.mapInArrow(
        pack_batches, "shift BIGINT, block BIGINT, pairs BINARY"
    )


class SkipGram:
    """Holds the vocabulary and persisted training pairs of a corpus, reusable for training with any seed.

    The vocabulary is every token in `words` that occurs at least `MIN_OCCURRENCES` times. `width` sets the number of
    blocks, and thus of parallel tasks, unless the corpus needs more. The vectors depend on the texts, width and seed,
    but not on the cluster. The texts are scanned twice, so they should be persisted. Their other columns distinguish
    duplicate texts, so that they are not all assigned to the same blocks. The pairs are written to `folder`.
    """

    def __init__(
        self,
        texts: DataFrame,
        width: int = TRAINING_PARALLELISM,
        folder: str | None = None,
    ):
        counts = compute_corpus_frequencies(texts).where(
            col("corpus_tf") >= MIN_OCCURRENCES
        )
        counts = counts.select(
            "word",
            _base_word_id("word").alias("id"),
            col("corpus_tf").alias("n_occurrences"),
        )
        counts, metrics = checkpoint_with_metrics(
            counts, n_words="count(*)", n_tokens="coalesce(sum(n_occurrences), 1)"
        )
        n_pairs = (WINDOW + 1) * metrics["n_tokens"]
        self._n_blocks = max(
            width,
            ceil(metrics["n_words"] / _WORDS_PER_BLOCK),
            ceil(sqrt(n_pairs / _PAIRS_PER_TASK)),
        )

        required_replicas = F.ceil(
            col("n_occurrences")
            * self._n_blocks
            / (metrics["n_tokens"] * _REPLICA_SHARE)
        )
        counts = counts.withColumn(
            "n_replicas", least(required_replicas, lit(self._n_blocks))
        )
        self._vocabulary = counts.withColumn(
            "id", expr("explode(sequence(id, id + n_replicas - 1))")
        )
        # Safe to collect: given `_REPLICA_SHARE`, fewer than eight words per block are replicated.
        pairs = _build_block_pairs(
            texts, counts.where("n_replicas > 1").toArrow(), self._n_blocks
        )
        self.pairs = write_partitioned_table(
            pairs, resolve_new_output_folder(texts.sparkSession, folder), "shift"
        )

    def _step(
        self,
        model: DataFrame,
        shift: int,
        rates: list[float],
        dimension: int,
        seed: list[int],
        *,
        is_last: bool,
    ) -> DataFrame:
        """Train each word block against the context block at offset `shift`, once per consecutive pair of `rates`.

        Between steps, `vector` is binary so Spark moves it as one value. The last step returns word vectors as arrays.
        """

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> tuple[list[pa.RecordBatch], list[bytes], bytearray]:
            """Return the replicas (with each vector's index in `place`), the packed pairs and the vector buffer."""
            replicas = []
            packed_pairs = []
            vector_buffer = bytearray()
            for batch in batches:
                packed_pairs += batch["pairs"].drop_null().to_pylist()
                rows = batch.drop_columns(["pairs", "vector"]).drop_null()
                vector_indices = len(vector_buffer) // (4 * dimension) + np.arange(
                    len(rows)
                )
                # `take` copies the rows so that they do not keep the whole batch in memory.
                replicas.append(
                    rows.take(np.arange(len(rows))).append_column(
                        "place", pa.array(vector_indices)
                    )
                )
                vector_buffer += b"".join(batch["vector"].drop_null().to_pylist())
            return replicas, packed_pairs, vector_buffer

        def load_or_init_vectors(
            table: pa.Table, vector_buffer: bytearray, as_contexts: bool
        ) -> np.ndarray:
            if not vector_buffer:
                return init_vectors(
                    np.asarray(table["word_hash"]), dimension, as_contexts=as_contexts
                )
            return np.frombuffer(vector_buffer, np.float32).reshape(-1, dimension)[
                np.asarray(table["place"])
            ]

        def to_vector_column(matrix: np.ndarray) -> pa.Array:
            if is_last:
                return dense.as_list_array(
                    pa.array(matrix.ravel()), np.full(len(matrix), dimension)
                )
            return pa.array([vector.tobytes() for vector in matrix], pa.binary())

        def train_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            replicas, packed_pairs, vector_buffer = read_partition(batches)
            if not any(map(len, replicas)):
                return
            rows = pa.Table.from_batches(replicas)
            rng = np.random.default_rng([*seed, rows["block"][0].as_py()])
            tables = [
                rows.filter(pc.field("is_context") == is_context).sort_by("word")
                for is_context in (False, True)
            ]
            words = load_or_init_vectors(tables[0], vector_buffer, False)
            contexts = load_or_init_vectors(tables[1], vector_buffer, True)
            del vector_buffer

            pairs = unpack_and_sort_pairs(
                packed_pairs, tables[0]["id"], tables[1]["id"]
            )
            del packed_pairs
            noise_weights = np.asarray(
                tables[1]["n_occurrences"]
            ) ** NOISE_POWER / np.asarray(tables[1]["n_replicas"])
            for rate_range in pairwise(rates):
                train_pairs(words, contexts, pairs, noise_weights, rate_range, rng)

            for table, matrix in zip(
                tables, (words,) if is_last else (words, contexts), strict=False
            ):
                for start in range(0, len(table), _VECTOR_BATCH_SIZE):
                    chunk = slice(start, start + _VECTOR_BATCH_SIZE)
                    yield from table[chunk].select(passthrough_columns).append_column(
                        "vector", to_vector_column(matrix[chunk])
                    ).to_batches()

        passthrough_columns = model.drop("vector").columns
        block = pmod(
            pmod("id", self._n_blocks) - col("is_context").cast("int") * shift,
            self._n_blocks,
        )
        pairs = self.pairs.where(col("shift") == shift).drop("shift")
        model_blocks = model.withColumns(
            {"block": block, "word_hash": xxhash64("word", "is_context", lit(seed))}
        )
        step_input = model_blocks.unionByName(pairs, allowMissingColumns=True)
        schema = f"{_REPLICA_SCHEMA}, vector {'ARRAY<FLOAT>' if is_last else 'BINARY'}"
        return step_input.repartitionById(
            self._n_blocks, col("block").cast("int")
        ).mapInArrow(train_partition, schema)

    def train(
        self, dimension: int = LEARNED_DIMENSION, passes: int = 1, seed: int = 0
    ) -> DataFrame:
        """Train the model and return checkpointed `word`, `n_occurrences` and `vector` rows for the whole vocabulary.

        Regardless of the number of steps, disk usage is limited to one step's shuffle and its input and output models.
        """
        spark = self.pairs.sparkSession
        initial_columns = {
            "is_context": explode(lit([False, True])),
            "vector": lit(None).cast("binary"),
        }
        model = self._vocabulary.withColumns(initial_columns)
        rates = np.linspace(LEARNING_RATE, 0, passes + 1).tolist()
        # All block pairs use the same learning rate decay, so they have equal weight. A single block needs no shifts.
        schedules = [rates] if self._n_blocks == 1 else map(list, pairwise(rates))
        *steps, (last_schedule, last_shift) = product(schedules, range(self._n_blocks))
        with eager_shuffle_cleanup(spark), ExitStack() as model_cleanup:
            for step, (schedule, shift) in enumerate(steps):
                trained = self._step(
                    model, shift, schedule, dimension, [seed, step], is_last=False
                )
                # Delete the previous model's folder as soon as the new model is written.
                with model_cleanup.pop_all():
                    model = write_table(
                        trained,
                        f"{model_cleanup.enter_context(scratch_folder(spark))}/model",
                    )
            words = self._step(
                model,
                last_shift,
                last_schedule,
                dimension,
                [seed, len(steps)],
                is_last=True,
            )
            replica_vectors = sort_array(collect_list("vector")).alias("vector")
            replicas_by_word = words.groupBy("word", "n_occurrences").agg(
                replica_vectors
            )
            vectors = checkpoint(
                replicas_by_word.withColumn("vector", _mean_vector(col("vector")))
            )
        return vectors.withColumn("vector", col("vector").cast("array<double>"))


def learn_word_vectors(
    texts: DataFrame,
    dimension: int,
    *,
    width: int = TRAINING_PARALLELISM,
    seed: int = 0,
    passes: int = 1,
) -> DataFrame:
    """Train word vectors with `SkipGram`, then delete the training pairs from disk."""
    with scratch_folder(texts.sparkSession) as scratch:
        return SkipGram(texts, width, f"{scratch}/pairs").train(dimension, passes, seed)


def center_vectors(df: DataFrame) -> DataFrame:
    """Subtract the mean from each `vector`. Undertrained vectors share a common direction that dominates all others."""
    position_means = (
        df.select(posexplode("vector").alias("position", "value"))
        .groupBy("position")
        .avg("value")
    )
    mean_vector = lit([value for _, value in sorted(position_means.collect())]).cast(
        "array<double>"
    )
    return df.withColumn(
        "vector", zip_with("vector", mean_vector, lambda value, mean: value - mean)
    )
