"""Lexical matching by weighted word overlap, using an inverted index of the exemplars."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    col,
    collect_list,
    desc,
    explode,
    expr,
    map_from_entries,
    map_keys,
    struct,
    when,
    xxhash64,
)

from chatsieve.functions.scores import (
    LEXICAL_THRESHOLD,
    is_abusive,
    quantize_score,
    overlap_similarity,
)
from chatsieve.functions.text import explode_words
from chatsieve.operators.candidates import find_candidates
from chatsieve.operators.concurrency import run_concurrently
from chatsieve.operators.corpus import Corpus
from chatsieve.operators.exemplars import (
    deduplicate_exemplars,
    assign_exemplar_ids,
    with_online_flag,
)
from chatsieve.operators.frequencies import with_unit_counts, word_weights
from chatsieve.operators.ranking import (
    filter_top_matches,
    with_match_rank,
    filter_by_similarity,
)
from chatsieve.operators.side_table import SideTable
from chatsieve.operators.word_list import WordList
from chatsieve.sources.inputs import Inputs

# The columns that describe a text's best match.
BEST_MATCH_COLUMNS = ("label", "exemplar_words", "n_shared", "sim")


def with_unit_weight(df: DataFrame, weights: SideTable) -> DataFrame:
    """Add the `unit_weight` of each `word`, defaulting to 1 for words missing from `weights`."""
    return df.join(
        weights.select("word", "unit_weight").for_join(), "word", "left"
    ).fillna({"unit_weight": 1.0})


def index_by_lexicon(exemplars: DataFrame, lexicon: WordList) -> SideTable:
    """Assign ids to deduplicated exemplars and add their lexicon tokens as `index_words`."""
    return assign_exemplar_ids(lexicon.find(exemplars, "index_words"))


def prepare_exemplars(
    inputs: Inputs, lexicon: WordList, *aggregates: Column
) -> SideTable:
    """Prepare all exemplars for a `LexicalIndex`, adding the `online` flag and aggregates over duplicate rows."""
    return index_by_lexicon(
        with_online_flag(
            deduplicate_exemplars(inputs.exemplars, *aggregates), inputs.online_types
        ),
        lexicon,
    )


def rank_by_overlap(scores: DataFrame) -> DataFrame:
    return with_match_rank(scores, desc("n_shared"))


def overlap_sort_key(prefix: str = "") -> Column:
    """Return a sort key in `rank_by_overlap` order for comparing matches across indexes. Lower is better."""
    label, exemplar_words, n_shared, sim = (
        prefix + name for name in BEST_MATCH_COLUMNS
    )
    return struct(-quantize_score(sim), -col(n_shared), label, exemplar_words)


def _word_id() -> Column:
    """Hash `word` to an id, as integers intersect much faster than strings. Only words in the index are hashed."""
    return xxhash64("word")


@dataclass(frozen=True)
class LexicalIndex:
    """Scores texts against exemplars with ids. Candidates are exemplars with an `index_words` entry in the text.

    Each text and exemplar is reduced once to its word ids and total weight. Scoring a pair then takes a single
    intersection, and the union weight is derived from the two totals.
    """

    exemplars: SideTable
    weights: SideTable

    @cached_property
    def _exemplar_words(self) -> DataFrame:
        return with_unit_weight(
            self.exemplars.rows.select("*", explode_words("tokens")), self.weights
        )

    @cached_property
    def _postings(self) -> SideTable:
        """Postings for the index words, plus all other exemplar words and weighted words with a null `exemplar_id`."""
        exemplar_id = when(
            array_contains("index_words", col("word")), col("exemplar_id")
        ).alias("exemplar_id")
        postings = self._exemplar_words.select("word", "unit_weight", exemplar_id)
        weighted_words = self.weights.rows.select("word", "unit_weight")
        return self.exemplars.reshaped(
            postings.unionByName(weighted_words, allowMissingColumns=True), self.weights
        )

    @cached_property
    def _profiles(self) -> SideTable:
        """One row per exemplar, with a `word_weights` map keyed by word id and the total `exemplar_weight`."""
        profiles = self._exemplar_words.groupBy(
            *self.exemplars.rows.drop("tokens").columns
        ).agg(
            map_from_entries(collect_list(struct(_word_id(), "unit_weight"))).alias(
                "word_weights"
            ),
            F.sum("unit_weight").alias("exemplar_weight"),
        )
        return self.exemplars.reshaped(profiles)

    def scores(self, texts: DataFrame) -> DataFrame:
        """Compute `n_shared`, `overlap` and `sim` for each `text_id` and candidate, keeping the exemplar columns."""
        # Every token has a base weight of 1, so words known to the index add only their weight in excess of 1.
        text_weight = expr("max(n_words) + sum(unit_weight - 1)").alias("text_weight")
        candidates = find_candidates(
            texts,
            self._postings,
            collect_list(_word_id()).alias("word_ids"),
            text_weight,
        )
        pairs = candidates.select(
            "text_id",
            "word_ids",
            "text_weight",
            explode("candidates").alias("exemplar_id"),
        )

        shared_weight = "aggregate(shared, 0D, (total, word_id) -> total + word_weights[word_id]) AS shared_weight"
        overlap = "least(1D, shared_weight / (text_weight + exemplar_weight - shared_weight)) AS overlap"
        return (
            self._profiles.join_onto(pairs, "exemplar_id")
            .withColumn("shared", array_intersect(map_keys("word_weights"), "word_ids"))
            .selectExpr("*", "size(shared) AS n_shared", shared_weight)
            .selectExpr(
                "text_id",
                *self.exemplars.rows.drop("tokens").columns,
                "n_shared",
                overlap
            )
            .withColumn("sim", overlap_similarity(col("overlap"), col("n_shared")))
        )

    def pairs(
        self, texts: DataFrame, min_sim: float = 0.0, best: int | None = None
    ) -> DataFrame:
        """Return the `scores` that meet `min_sim`, with `match_rank`, optionally limited to the top `best` per text."""
        scores = self.scores(texts)
        ranked_pairs = rank_by_overlap(
            filter_by_similarity(scores, min_sim) if min_sim else scores
        )
        return filter_top_matches(ranked_pairs, best) if best else ranked_pairs

    def best(
        self,
        texts: DataFrame,
        min_sim: float = 0.0,
        *,
        columns: Sequence[str] = BEST_MATCH_COLUMNS
    ) -> DataFrame:
        """Return `text_id` and the given `columns` of each text's best match, if it meets `min_sim`."""
        return self.pairs(texts, min_sim, best=1).select("text_id", *columns)

    def flagged(
        self, texts: DataFrame, threshold: float = LEXICAL_THRESHOLD
    ) -> DataFrame:
        """Return the best matches that meet `threshold` and have an abusive label."""
        return self.best(texts, threshold).where(is_abusive())


def build_full_corpus_index(inputs: Inputs, exemplars: DataFrame) -> LexicalIndex:
    """Index `exemplars` using word weights from all messages, for jobs that score few or none of those messages."""
    lexicon = WordList(inputs.lexicon)
    indexed_exemplars, weights = run_concurrently(
        inputs.spark,
        lambda: index_by_lexicon(deduplicate_exemplars(exemplars), lexicon),
        lambda: word_weights(
            with_unit_counts(inputs.messages), inputs.exemplars, lexicon
        ),
    )
    return LexicalIndex(indexed_exemplars, weights)


class LexicalMatchContext:
    """Shared setup for most lexical jobs, built from a single scan of the messages.

    Attributes:
        corpus: the suspicious messages, i.e. those containing a word from `lexicon`.
        texts: the distinct texts of those messages.
        weights: the word weights computed over the full corpus.
        exemplars: all deduplicated exemplars.
        index: the index of exemplars with an online label, using those weights.
    """

    def __init__(
        self,
        inputs: Inputs,
        per_message: Sequence[Column] = (),
        per_exemplar: Sequence[Column] = (),
    ):
        """The aggregates are computed over duplicate rows and added to `corpus.messages` and the scored pairs."""
        self.lexicon = WordList(inputs.lexicon)

        def scan_messages() -> tuple[Corpus, SideTable]:
            corpus = Corpus(inputs.messages, self.lexicon, *per_message)
            return corpus, word_weights(corpus.counts, inputs.exemplars, self.lexicon)

        (self.corpus, self.weights), self.exemplars = run_concurrently(
            inputs.spark,
            scan_messages,
            lambda: prepare_exemplars(inputs, self.lexicon, *per_exemplar),
        )
        self.texts = self.corpus.texts()
        self.index = LexicalIndex(self.exemplars.where("online"), self.weights)
