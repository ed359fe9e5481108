"""A toxicity classifier that is robust to obfuscation with inserted letters, punctuation or spaces.

The model is a multiple-instance SVM trained on labelled sentences. Every word in a clean sentence is a negative
instance, and one word in a toxic sentence, its indicator (the "witness" in multiple-instance learning), is positive.
A text's evidence is the sum of its positive word margins, so non-toxic words never offset a toxic one. Longer clean
texts are more likely to contain a false positive, so the evidence threshold grows with text length, up to a bound
fitted to the training examples.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice
from math import fsum
from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count_if,
    desc,
    explode_outer,
    left,
    lit,
    posexplode,
    row_number,
    split,
    struct,
    xxhash64,
)

from chatsieve.llm.additive_model import sigmoid
from chatsieve.llm.batches import cache_per_worker, map_text_column
from chatsieve.llm.string_kernel import StringKernelSvm
from chatsieve.operators.side_table import SideTable
from chatsieve.sources.workspace import checkpoint, checkpoint_with_metrics

MAX_TOXICITY = 0.5

# Margin for a text with no words, and the log-odds slope at the decision boundary. The slope flattens further out.
_NON_TOXIC_MARGIN = -1.0
_LOG_ODDS_PER_MARGIN = 4.0

# In a toxic text, only the sentences with the top indicators by purity are labelled toxic, subject to a minimum purity.
_INDICATORS_PER_TEXT = 3
_MIN_PURITY = 0.75
_STEM_LETTERS = 5
_PRIOR_SENTENCES = 2

_SVM_COST = 10.0
_NEGATIVES_PER_PASS = 3_000
_MINING_PASSES = 2
_MAX_OBFUSCATIONS = 32

# Candidate evidence thresholds, all below the margin of a common insult.
# Half the threshold applies to a text with _HALF_THRESHOLD_TOKENS tokens.
_THRESHOLD_GRID = np.linspace(0.5, 2.5, 9)
_HALF_THRESHOLD_TOKENS = 50

_MAX_WORD_LETTERS = 24
_TOKEN_CACHE_SIZE = 600_000

_SENTENCE_END = r"[.!?]\s|\n"
_SPACED_LETTERS = re.compile(r" \w \w(?: \w\b)+")
_LETTERS = re.compile(r"[^\W\d_]+")
_REPEATED_CHARACTERS = re.compile(r"(.)\1\1+")

# Maps leetspeak digits and symbols to the letters they resemble.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")


def _tokenize(text: bytes) -> set[str]:
    """Split on whitespace into distinct lowercase tokens, merging runs of three or more single letters."""
    line = f" {text.decode(errors='replace').lower()} ".replace("\n", " ")
    line = _SPACED_LETTERS.sub(lambda match: f" {match[0].replace(' ', '')}", line)
    return set(line.replace(". ", " ").replace(", ", " ").split())


def _expand_token_variants(token: str) -> list[str]:
    """Return the normalized variants of a token, splitting long ones into overlapping chunks.

    The variants are the token's letters alone, each run of three or more letters, the letters with elongations
    collapsed and, if the token is mostly letters, its leetspeak decoding.
    """
    if (
        token.isalpha()
        and len(token) <= _MAX_WORD_LETTERS
        and not _REPEATED_CHARACTERS.search(token)
    ):
        return [token]
    runs = _LETTERS.findall(token)
    stride = _MAX_WORD_LETTERS // 2
    letters = "".join(runs)
    stripped = token.rstrip("!?.")
    decoded = (
        "".join(_LETTERS.findall(stripped.translate(_LEETSPEAK_TABLE)))
        if 2 * len(letters) > len(stripped)
        else ""
    )
    variants = {
        letters,
        decoded,
        _REPEATED_CHARACTERS.sub(r"\1", letters),
        *(run for run in runs if len(run) > 2),
    } - {""}
    return [
        word[i : i + _MAX_WORD_LETTERS]
        for word in variants
        for i in range(0, max(len(word) - stride, 1), stride)
    ]


def _extract_word_lists(texts: list[bytes]) -> pa.Array:
    return pa.array(
        [
            set(chain.from_iterable(map(_expand_token_variants, _tokenize(text))))
            for text in texts
        ],
        pa.list_(pa.string()),
    )


def _smoothed_purity(prior: Column | float) -> Column:
    """Return the fraction of sentences that are toxic, smoothed towards `prior` when counts are low."""
    return (col("n_toxic") + _PRIOR_SENTENCES * prior) / (
        col("n_toxic") + col("n_clean") + _PRIOR_SENTENCES
    )


def _select_indicator_words(
    toxic_words: DataFrame, word_counts: DataFrame, toxic_fraction: float
) -> DataFrame:
    """Return each indicator `word` with its `purity` and `n_texts`, the number of texts it was selected for.

    A sentence's indicator is its highest-purity word. Purity is smoothed with a prior from words with the same stem.
    """
    stemmed = word_counts.withColumn("stem", left("word", lit(_STEM_LETTERS)))
    stem_counts = stemmed.groupBy("stem").agg(
        *(F.sum(name).alias(name) for name in ("n_toxic", "n_clean"))
    )
    priors = stem_counts.select("stem", _smoothed_purity(toxic_fraction).alias("prior"))
    candidates = (
        stemmed.where("n_toxic > n_clean")
        .join(priors, "stem")
        .withColumn("purity", _smoothed_purity(col("prior")))
    )
    purities = SideTable.of(
        candidates.where(col("purity") >= _MIN_PURITY).select("word", "purity")
    )

    by_sentence = purities.join_onto(toxic_words, "word").groupBy("example", "sentence")
    indicators = by_sentence.agg(
        F.max(struct("purity", "word")).alias("witness")
    ).select("example", "witness.*")
    rank = row_number().over(
        Window.partitionBy("example").orderBy(desc("purity"), "word")
    )
    top_indicators = (
        indicators.distinct()
        .withColumn("rank", rank)
        .where(col("rank") <= _INDICATORS_PER_TEXT)
    )
    return top_indicators.groupBy("word", "purity").agg(F.count("*").alias("n_texts"))


def _generate_obfuscations(word: str, n_texts: int) -> Iterator[str]:
    """Yield variants with one and two random letters inserted, so the model generalizes to such obfuscations.

    One pair is generated per supporting text, up to a cap. This limits the influence of rare indicators, which may
    be mislabelled.
    """
    rng = Random(word)
    for i in range(min(n_texts, _MAX_OBFUSCATIONS) if len(word) > 1 else 0):
        variant = word
        for position in (1 + i % (len(word) - 1), rng.randint(1, len(word))):
            variant = (
                variant[:position] + rng.choice(ascii_lowercase) + variant[position:]
            )
            yield variant


def _generate_affixes(word: str) -> Iterator[str]:
    """Yield prefixes and suffixes of up to two thirds of the word, as negatives that share its subsequences."""
    return (
        affix
        for size in range(2, 2 * len(word) // 3 + 1)
        for affix in (word[:size], word[-size:])
    )


def _train_with_hard_negatives(
    indicators: list, clean_words: DataFrame, n_landmarks: int
) -> StringKernelSvm:
    """Train the SVM with hard negative mining: fit, find the highest-scoring clean words in Spark, and refit."""
    toxic_words = [row.word for row in indicators]
    positives = {
        variant: row.purity
        for row in indicators
        for variant in _generate_obfuscations(row.word, row.n_texts)
    }
    positives |= {row.word: row.purity * min(row.n_texts, 5) for row in indicators}
    affixes = {
        affix: 1.0
        for word in toxic_words
        for affix in _generate_affixes(word)
        if affix not in positives
    }
    hard_negatives: dict[str, float] = {}

    def fit() -> StringKernelSvm:
        negatives = affixes | hard_negatives
        landmarks = list(
            dict.fromkeys(
                [*toxic_words, *islice(affixes, n_landmarks // 8), *hard_negatives]
            )
        )[:n_landmarks]
        cost = _SVM_COST * np.array([*positives.values(), *negatives.values()])
        return StringKernelSvm(landmarks, list(positives), list(negatives), cost)

    for _ in range(_MINING_PASSES):
        scored = clean_words.withColumn("margin", _word_margins(fit()))
        top_negatives = scored.orderBy(desc("margin"), "word").take(_NEGATIVES_PER_PASS)
        hard_negatives |= {row.word: min(row.n_clean, 20) for row in top_negatives}
    return fit()


def _word_margins(model: StringKernelSvm) -> Column:
    return map_text_column(
        lambda words: pa.array(model.margins([word.decode() for word in words])),
        "DOUBLE",
        "word",
    )


def _text_margins(
    evidence: np.ndarray, n_tokens: np.ndarray, threshold: float
) -> np.ndarray:
    """Return margins that are positive where the evidence exceeds the length-scaled threshold.

    Evidence equal to `_NON_TOXIC_MARGIN` is returned unchanged.
    """
    scaled_threshold = threshold * n_tokens / (n_tokens + _HALF_THRESHOLD_TOKENS)
    return (evidence - scaled_threshold) / (1 + scaled_threshold)


class _ToxicityScorer:
    """Scores texts, caching the margin of each token."""

    def __init__(self, pickled_model: bytes):
        self._machine = cloudpickle.loads(pickled_model)
        self._margins = {}

    def _learn(self, tokens: Iterable[str]) -> None:
        if len(self._margins) > _TOKEN_CACHE_SIZE:
            self._margins.clear()
        uncached = [token for token in tokens if token not in self._margins]
        variants = list(map(_expand_token_variants, uncached))
        token_indices = np.arange(len(uncached)).repeat(
            np.fromiter(map(len, variants), int)
        )
        margins = np.full(len(uncached), _NON_TOXIC_MARGIN)
        np.maximum.at(
            margins,
            token_indices,
            self._machine.margins(list(chain.from_iterable(variants))),
        )
        self._margins.update(zip(uncached, margins.tolist(), strict=True))

    def _evidence(self, tokens: set[str]) -> float:
        """Return the sum of the positive margins, or the maximum margin if none is positive."""
        margins = list(map(self._margins.__getitem__, tokens))
        max_margin = max(margins, default=_NON_TOXIC_MARGIN)
        return (
            fsum(margin for margin in margins if margin > 0)
            if max_margin > 0
            else max_margin
        )

    def weigh(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the toxicity evidence and distinct token count of each text."""
        token_sets = list(map(_tokenize, texts))
        self._learn(set().union(*token_sets))
        return np.fromiter(map(self._evidence, token_sets), float), np.fromiter(
            map(len, token_sets), float
        )

    def scores(self, texts: list[bytes], threshold: float) -> pa.Array:
        return pa.array(
            sigmoid(
                _LOG_ODDS_PER_MARGIN
                * np.arcsinh(_text_margins(*self.weigh(texts), threshold))
            )
        )


def _fit_threshold(
    examples: DataFrame, get_scorer: Callable[[], _ToxicityScorer]
) -> float:
    """Return the smallest threshold in `_THRESHOLD_GRID` that maximizes balanced accuracy."""

    def count_exceeded_thresholds(texts: list[bytes]) -> pa.Array:
        return pa.array(
            (
                _text_margins(*get_scorer().weigh(texts), _THRESHOLD_GRID[:, None]) >= 0
            ).sum(axis=0)
        )

    scored = examples.select(
        map_text_column(count_exceeded_thresholds, "BIGINT", "text").alias(
            "n_exceeded"
        ),
        "label",
    )
    histogram = np.zeros((2, len(_THRESHOLD_GRID) + 1))
    for is_toxic, n_exceeded, count in (
        scored.groupBy("label", "n_exceeded").count().collect()
    ):
        histogram[int(is_toxic), n_exceeded] = count
    tn_rate, fn_rate = histogram.cumsum(axis=1)[:, :-1] / np.maximum(
        histogram.sum(axis=1, keepdims=True), 1
    )
    return float(_THRESHOLD_GRID[np.argmax(tn_rate - fn_rate)])


class ToxicityClassifier:
    """A classifier trained on a bounded sample of `text` and `label`, e.g. from `sample_training_examples`.

    Examples may be sentences or whole documents. All sentences in a clean document are labelled clean; in a toxic
    document, only those with the strongest indicators are labelled toxic. Up to half of the `n_landmarks` are the
    most frequent indicator words, and the rest are their affixes and mined hard negatives. If no indicator words
    are found, every text is scored as non-toxic.
    """

    def __init__(self, examples: DataFrame, *, n_landmarks: int = 512):
        examples = checkpoint(examples.dropna(subset="label"))
        sentences = examples.select(
            xxhash64("text").alias("example"),
            "label",
            posexplode(array_distinct(split("text", _SENTENCE_END))).alias(
                "sentence", "text"
            ),
        )
        word = explode_outer(
            map_text_column(_extract_word_lists, "ARRAY<STRING>", "text")
        ).alias("word")
        words = sentences.select("example", "label", "sentence", word).dropna()
        count_exprs = count_if("label").alias("n_toxic"), count_if(~col("label")).alias(
            "n_clean"
        )
        word_counts, metrics = checkpoint_with_metrics(
            words.groupBy("word").agg(*count_exprs),
            toxic_share="try_divide(sum(n_toxic), sum(n_toxic + n_clean))",
        )
        indicators = _select_indicator_words(
            words.where("label"), word_counts, metrics["toxic_share"] or 0.0
        )
        top_indicators = indicators.orderBy(
            desc("n_texts"), desc("purity"), "word"
        ).take(n_landmarks // 2)
        self.witnesses = [row.word for row in top_indicators]
        self._scorer, self.allowance = None, 0.0
        if top_indicators:
            model = _train_with_hard_negatives(
                top_indicators, word_counts.where("n_clean > 0"), n_landmarks
            )
            self._scorer = cache_per_worker(
                examples.sparkSession, _ToxicityScorer, cloudpickle.dumps(model)
            )
            self.allowance = _fit_threshold(examples, self._scorer)

    def score(self, text: Column | str = "text") -> Column:
        """Score the whole text from 0 to 1, with 0.5 at the decision boundary. Null or wordless texts score lowest."""
        get_scorer = self._scorer
        threshold = self.allowance
        if get_scorer is None:
            return lit(float(sigmoid(_LOG_ODDS_PER_MARGIN * _NON_TOXIC_MARGIN)))
        return map_text_column(
            lambda texts: get_scorer().scores(texts, threshold), "DOUBLE", text
        )

    def keep_harmless(
        self, docs: DataFrame, threshold: float = MAX_TOXICITY
    ) -> DataFrame:
        """Filter to rows that score below `threshold`, preserving all columns and duplicates."""
        return docs.where(self.score() < threshold)
