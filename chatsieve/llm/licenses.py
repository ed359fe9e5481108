"""Licence notice detection using a positional index of each notice's rarest words.

A first pass computes the document frequency of every template word. Each template is then indexed by the
highest-IDF words of one of its required key phrases. A candidate is verified only where all of a template's postings
imply the same start position. This holds for every true notice, so none are missed. No text is shuffled.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from math import log
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode_outer

from chatsieve.llm.batches import map_text_column
from chatsieve.llm.license_templates import BASE_PHRASES, NOTICES
from chatsieve.llm.numbering import totals

MIN_SCORE = 0.4

_INDEXED_WORDS = 3
# Position shifts allowed for inserted or missing words in a notice. Smaller shifts are tried first.
_SHIFTS = sorted(range(-4, 5), key=abs)

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()

_MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "first_word": pa.int64(),
        "last_word": pa.int64(),
        "score": pa.float64(),
    }
)
_SCAN_TYPE = pa.struct({"n_words": pa.int64(), "matches": pa.list_(_MATCH_TYPE)})
_SCAN_SCHEMA = "n_words BIGINT, matches ARRAY<STRUCT<label STRING, first_word BIGINT, last_word BIGINT, score DOUBLE>>"


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


class _Template(NamedTuple):
    label: str
    words: list[bytes]
    key_phrases: list[range]


def _parse_template(label: str, text: str) -> _Template:
    words, key_phrases = [], []
    for i, part in enumerate(re.split("[{}]", text)):
        start = len(words)
        words = words + _words(part.encode())
        if i % 2 and len(words) > start:
            key_phrases.append(range(start, len(words)))
    if not key_phrases:
        raise ValueError(f"the template of {label} needs a key phrase in braces")
    return _Template(label, words, key_phrases)


def _compute_idf(docs: DataFrame, vocabulary: frozenset[bytes]) -> dict[bytes, float]:
    """Compute each vocabulary word's smoothed IDF. Each document emits its word ids, plus 0 for the document count."""
    word_ids = {
        word: word_id for word_id, word in enumerate(sorted(vocabulary), start=1)
    }

    def extract_word_ids(texts: list[bytes]) -> pa.Array:
        ids_per_doc = [
            [0, *map(word_ids.get, vocabulary.intersection(_words(text)))]
            for text in texts
        ]
        return pa.array(ids_per_doc, pa.list_(pa.int32()))

    doc_words = docs.select(
        explode_outer(map_text_column(extract_word_ids, "ARRAY<INT>", "text")).alias(
            "number"
        )
    )
    doc_freqs = totals(doc_words, col("number"), len(word_ids) + 1)
    return {
        word: log(1 + (doc_freqs[0] + 1) / (doc_freqs[word_id] + 1))
        for word, word_id in word_ids.items()
    }


class _RareWordIndex:
    def __init__(
        self, templates: list[_Template], idf: Mapping[bytes, float], min_score: float
    ):
        self._templates = templates
        self._idf = idf
        self._min_score = min_score
        self._postings = defaultdict(list)
        self._n_postings = []
        for template_id, (_, words, key_phrases) in enumerate(templates):
            candidates = [
                sorted(phrase, key=lambda pos: -idf[words[pos]])[:_INDEXED_WORDS]
                for phrase in key_phrases
            ]
            indexed_positions = max(
                candidates,
                key=lambda positions: sum(idf[words[pos]] for pos in positions),
            )
            self._n_postings.append(len(indexed_positions))
            for pos in indexed_positions:
                self._postings[words[pos]].append((template_id, pos))

    def _verified(
        self, words: list[bytes], template: _Template, start: int
    ) -> tuple | None:
        def find_span(span: range) -> int | None:
            expected = template.words[span.start : span.stop]
            candidates = (start + span.start + shift for shift in _SHIFTS)
            return next(
                (
                    pos
                    for pos in candidates
                    if pos >= 0 and words[pos : pos + len(expected)] == expected
                ),
                None,
            )

        if None in map(find_span, template.key_phrases):
            return None
        weights = [self._idf[word] for word in template.words]
        positions = [find_span(range(i, i + 1)) for i in range(len(weights))]
        matched = {
            pos: weight
            for pos, weight in zip(positions, weights, strict=True)
            if pos is not None
        }
        score = min(sum(matched.values()) / sum(weights), 1.0)
        return (
            (template.label, min(matched), max(matched), score)
            if score >= self._min_score
            else None
        )

    def _matches(self, words: list[bytes]) -> list[tuple]:
        postings = self._postings
        hits = [pos for pos, word in enumerate(words) if word in postings]
        hit_counts = Counter(
            (pos - offset, template_id)
            for pos in hits
            for template_id, offset in postings[words[pos]]
        )
        candidates = sorted(
            key
            for key, n_hits in hit_counts.items()
            if n_hits == self._n_postings[key[1]]
        )
        return list(
            filter(
                None,
                (
                    self._verified(words, self._templates[i], start)
                    for start, i in candidates
                ),
            )
        )

    def scan(self, texts: list[bytes]) -> pa.Array:
        return pa.array(
            [(len(words), self._matches(words)) for words in map(_words, texts)],
            _SCAN_TYPE,
        )


def scan_licenses(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] = BASE_PHRASES + NOTICES,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Scan each row for licence notices, returning `doc_id`, `n_words` and `matches`.

    Each match has a `label`, `first_word`, `last_word` and `score`. Words are runs of digits, letters and non-ASCII
    characters, with A-Z lowercased, and positions are zero-based. A match must contain all of its template's key
    phrases. Its score is the IDF-weighted fraction of template words found at or near their expected position.

    Matches may overlap, and every occurrence is reported. Null text is treated as empty and has no matches.
    Duplicate rows and null ids are preserved, other columns are ignored, and empty input returns no rows.
    """
    parsed = [_parse_template(label, text) for label, text in templates]
    idf = _compute_idf(
        docs, frozenset(word for template in parsed for word in template.words)
    )
    scan = map_text_column(
        _RareWordIndex(parsed, idf, min_score).scan, _SCAN_SCHEMA, "text"
    )
    return docs.select("doc_id", scan.alias("scan")).select("doc_id", "scan.*")
