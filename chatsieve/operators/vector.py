"""Cosine similarity matching on mean word vectors, limited to exemplars that share a vocabulary word with the text."""

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, posexplode, sort_array

from chatsieve.functions import dense
from chatsieve.functions.text import explode_words
from chatsieve.functions.vectors import cosine, is_nonzero
from chatsieve.operators.candidates import find_candidates
from chatsieve.operators.concurrency import run_concurrently
from chatsieve.operators.corpus import Corpus
from chatsieve.operators.exemplars import deduplicate_exemplars, assign_exemplar_ids
from chatsieve.operators.frequencies import compute_exemplar_word_frequencies
from chatsieve.operators.ranking import (
    N_SLOTS,
    filter_top_matches,
    collect_ranked_matches,
    with_match_rank,
    filter_by_similarity,
    slot_columns,
)
from chatsieve.operators.side_table import SideTable
from chatsieve.operators.skip_gram import learn_word_vectors
from chatsieve.operators.word_list import WordList
from chatsieve.operators.word_vectors import WordVectors
from chatsieve.sources.inputs import Inputs
from chatsieve.sources.schemas import MESSAGE_KEY

# Words at or above this corpus frequency are not indexed because they would generate too many candidate pairs.
FREQUENCY_CAP = 30_000


def build_capped_vocabulary(inputs: Inputs, frequency_cap: int) -> DataFrame:
    """Return the exemplar words that occur in the messages at least once but fewer than `frequency_cap` times."""
    return compute_exemplar_word_frequencies(
        inputs.messages, inputs.exemplars
    ).under_cap(frequency_cap)


def embedded_exemplars(exemplars: DataFrame, vectors: WordVectors) -> SideTable:
    """Deduplicate exemplars and add an ID and a `vector`. Zero vectors are dropped because their cosine is undefined."""
    return assign_exemplar_ids(
        deduplicate_exemplars(exemplars),
        lambda rows: vectors.embed(rows).where(is_nonzero()),
    )


def to_vector_slots(messages: DataFrame) -> DataFrame:
    """Select the message key and flatten `matches` into three pairs of `sim` and `label` columns."""
    return messages.select(*MESSAGE_KEY, *slot_columns(sim=0.0, label=""))


class VectorIndex:
    """Scores texts against embedded exemplars.

    Candidates are generated by a join on words. When both the common word vectors and the exemplars are small enough
    to broadcast, a UDF computes similarities on broadcast matrices, so no vector is shuffled or copied per pair.
    """

    def __init__(
        self, exemplars: SideTable, vectors: WordVectors, vocabulary: WordList
    ):
        self.exemplars = exemplars
        self.vectors = vectors
        self.vocabulary = vocabulary
        self._in_tasks = exemplars.small and vectors.common.small

    def with_candidates(self, texts: DataFrame) -> DataFrame:
        """Return `text_id`, `words` and `candidates`, the IDs of exemplars sharing a vocabulary word with the text.

        Also adds `rare_vectors` when `pairs` requires it.
        """
        postings = self.vocabulary.listed(
            self.exemplars.rows.select("exemplar_id", explode_words("tokens"))
        )
        candidates = find_candidates(texts, self.exemplars.reshaped(postings))
        texts = texts.select("text_id", "words")
        return (
            self.vectors.with_rare_vectors(texts) if self._in_tasks else texts
        ).join(candidates, "text_id")

    def pairs(
        self, candidates: DataFrame, min_sim: float = -1.0, best: int | None = None
    ) -> DataFrame:
        """Return `sim`, `match_rank`, `label` and `exemplar_words` for each pair of `text_id` and candidate exemplar.

        Pairs below `min_sim` are dropped. If set, `best` limits the number of matches per text.
        """
        if self._in_tasks:
            similarities = self._cosines_in_tasks(candidates, min_sim, best)
        else:
            similarities = self._cosines_by_join(candidates, min_sim, best)
        return self.exemplars.select(
            "exemplar_id", "label", "exemplar_words"
        ).join_onto(similarities, "exemplar_id")

    def best(self, texts: DataFrame, min_sim: float = -1.0) -> DataFrame:
        """Return the top match for each text, omitting texts with no match of at least `min_sim`."""
        return self.pairs(self.with_candidates(texts), min_sim, 1).select(
            "text_id", "label", "exemplar_words", "sim"
        )

    def top_three(self, corpus: Corpus) -> DataFrame:
        """Return each message with its top three exemplar matches as slot columns."""
        top_matches = self.pairs(self.with_candidates(corpus.texts()), best=N_SLOTS)
        return to_vector_slots(
            corpus.attach(
                top_matches.groupBy("text_id").agg(
                    collect_ranked_matches("sim", "label")
                ),
                "left",
            )
        )

    @cached_property
    def _shared_exemplars(self) -> Broadcast:
        table = self.exemplars.to_arrow("exemplar_id", "vector").sort_by("exemplar_id")
        unit_vectors = dense.normalize_rows(
            dense.as_matrix(table["vector"], self.vectors.dimension)
        )
        return self.exemplars.rows.sparkSession.sparkContext.broadcast(
            (table["exemplar_id"].to_numpy(), unit_vectors)
        )

    def _cosines_in_tasks(
        self, candidates: DataFrame, min_sim: float, best: int | None
    ) -> DataFrame:
        words_broadcast = self.vectors.shared
        exemplars_broadcast = self._shared_exemplars

        @arrow_udf("ARRAY<STRUCT<exemplar_id: BIGINT, sim: DOUBLE>>")
        def rank_candidates(
            words: pa.Array, candidate_ids: pa.Array, rare_vectors: pa.Array
        ) -> pa.Array:
            exemplar_ids, exemplar_matrix = exemplars_broadcast.value
            sums = dense.sum_token_vectors(words, *words_broadcast.value)[0]
            dense.add_vectors(sums, rare_vectors)
            text_matrix = dense.normalize_rows(sums)
            text_indices = dense.get_parent_indices(candidate_ids)
            flat_ids = np.asarray(candidate_ids.flatten())
            sims = dense.rowwise_dot(
                text_matrix,
                text_indices,
                exemplar_matrix,
                np.searchsorted(exemplar_ids, flat_ids),
            ).clip(-1, 1)
            match_indices = np.flatnonzero(
                text_matrix.any(axis=1)[text_indices]
                & (dense.quantize_scores(sims) >= round(min_sim * 1e6))
            )
            match_indices = match_indices[
                dense.top_k_per_group(
                    text_indices[match_indices],
                    sims[match_indices],
                    best or len(match_indices),
                )
            ]
            matches = pa.StructArray.from_arrays(
                [flat_ids[match_indices], sims[match_indices]], ["exemplar_id", "sim"]
            )
            return dense.as_list_array(
                matches, np.bincount(text_indices[match_indices], minlength=len(words))
            )

        rare_vectors_col = (
            array().cast("array<float>")
            if self.vectors.rare is None
            else "rare_vectors"
        )
        exploded_matches = posexplode(
            rank_candidates("words", sort_array("candidates"), rare_vectors_col)
        ).alias("position", "found")
        return candidates.select("text_id", exploded_matches).selectExpr(
            "text_id", "found.*", "position + 1 AS match_rank"
        )

    def _cosines_by_join(
        self, candidates: DataFrame, min_sim: float, best: int | None
    ) -> DataFrame:
        texts = self.vectors.embed(candidates).where(is_nonzero())
        pairs = texts.selectExpr(
            "text_id", "vector AS text_vector", "explode(candidates) AS exemplar_id"
        )
        sim = cosine("text_vector", "vector").alias("sim")
        scores = self.exemplars.join_onto(pairs, "exemplar_id").select(
            "text_id", "exemplar_id", sim
        )
        ranked_matches = with_match_rank(filter_by_similarity(scores, min_sim))
        return filter_top_matches(ranked_matches, best) if best else ranked_matches


def embed_pretrained_exemplars(
    inputs: Inputs, dimension: int
) -> tuple[SideTable, WordVectors]:
    """Return the embedded exemplars and the pretrained word vectors used to embed them."""
    vectors = WordVectors.pretrained(inputs.pretrained_vectors, dimension)
    return embedded_exemplars(inputs.exemplars, vectors), vectors


def build_pretrained_index(
    inputs: Inputs, dimension: int, frequency_cap: int
) -> VectorIndex:
    """Embed the exemplars with pretrained word vectors and index them by the words below the frequency cap."""
    embeddings, vocabulary = run_concurrently(
        inputs.spark,
        lambda: embed_pretrained_exemplars(inputs, dimension),
        lambda: WordList(build_capped_vocabulary(inputs, frequency_cap)),
    )
    return VectorIndex(*embeddings, vocabulary)


def build_training_texts(
    corpus: Corpus, exemplars: DataFrame, vocabulary: WordList
) -> DataFrame:
    """Return the `words` of every message and exemplar row eligible for vector matching, including duplicates."""
    return corpus.delivered_texts().union(
        vocabulary.holding(exemplars).selectExpr("words", "xxhash64(label)")
    )


def prepare_learned_match(
    inputs: Inputs, vocabulary: WordList, dimension: int, **training_params: int
) -> tuple[Corpus, VectorIndex]:
    """Return the messages containing a vocabulary word and an exemplar index trained on `build_training_texts`."""
    corpus = Corpus(inputs.messages, vocabulary)
    learned_vectors = learn_word_vectors(
        build_training_texts(corpus, inputs.exemplars, vocabulary),
        dimension,
        **training_params,
    )
    vectors = WordVectors.learned(learned_vectors, dimension)
    return corpus, VectorIndex(
        embedded_exemplars(inputs.exemplars, vectors), vectors, vocabulary
    )
