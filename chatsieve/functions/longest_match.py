"""Dictionary-based word segmentation. Each token boundary depends on the previous one, which is expensive in SQL."""

import re
import sys
from collections import defaultdict
from collections.abc import Iterable

from pyspark import cloudpickle

# Pickle this module by value with task closures, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DIGITS = re.compile("[0-9]+")


class LongestMatchSegmenter:
    """Segment text by forward maximum matching. Dictionary words must not contain spaces."""

    def __init__(self, words: Iterable[str]):
        # Skip single characters, which are tokens anyway, and words with a leading digit, where a digit run always wins.
        self._words = frozenset(
            word for word in words if len(word) > 1 and not _DIGITS.match(word)
        )
        prefix_lengths = defaultdict(set)
        for word in self._words:
            prefix_lengths[word[:2]].add(len(word))
        self._lengths_by_start = {
            prefix: sorted(lengths, reverse=True)
            for prefix, lengths in prefix_lengths.items()
        }

    def cut(self, text: str) -> str:
        """Tokenize left to right, preferring the longest word, then a digit run, then one character. Skip spaces."""
        tokens, position = [], 0
        while position < len(text):
            for length in self._lengths_by_start.get(text[position : position + 2], ()):
                if (token := text[position : position + length]) in self._words:
                    break
            else:
                token = (
                    _DIGITS.match(text, position).group()
                    if "0" <= text[position] <= "9"
                    else text[position]
                )
            position += len(token)
            if token != " ":
                tokens.append(token)
        return " ".join(tokens)
