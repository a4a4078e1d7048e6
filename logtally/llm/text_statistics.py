"""Document-level text quality statistics for any whitespace-delimited language."""

import sys
import unicodedata
from functools import cache
from math import log1p

import numpy as np

from logtally.llm.words import iter_text_blocks, hash_ngrams, hash_words

STATISTICS = (
    "log_words",
    "log_word_length",
    "log_line_length",
    "upper_case_share",
    "digit_share",
    "space_share",
    "punctuation_share",
    "symbol_share",
    "distinct_word_share",
    "top_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
    "finished_line_share",
)

_LETTER, _UPPER, _DIGIT, _SPACE, _PUNCTUATION, _SYMBOL = range(6)
# Punctuation that is common in prose, and punctuation that can end a line of prose.
_PROSE_PUNCTUATION = ".,;:'\"()-’“”、。，"
_TERMINAL_PUNCTUATION = tuple('.?!"”。')


def compute_text_statistics(text: str) -> list[float]:
    """Return the statistics in `STATISTICS` order. All values are 0 for an empty string."""
    class_counts = np.zeros(_SYMBOL + 1, np.int64)
    for block in iter_text_blocks(text):
        char_classes = _character_class_table()[
            np.frombuffer(block.encode("utf-32-le"), "<u4")
        ]
        class_counts += np.bincount(char_classes, minlength=len(class_counts))
    words = hash_words(text)
    word_counts = np.unique(words, return_counts=True)[1]
    trigrams = np.sort(hash_ngrams(words, 3))
    lines = [line for line in map(str.strip, text.splitlines()) if line]

    def safe_divide(numerator: int, denominator: int) -> float:
        return float(numerator / denominator) if denominator else 0.0

    return [
        log1p(len(words)),
        log1p(safe_divide(len(text) - class_counts[_SPACE], len(words))),
        log1p(safe_divide(len(words), len(lines))),
        *[safe_divide(count, len(text)) for count in class_counts[_UPPER:]],
        safe_divide(len(word_counts), len(words)),
        safe_divide(word_counts.max(initial=0), len(words)),
        safe_divide(np.count_nonzero(trigrams[1:] == trigrams[:-1]), len(trigrams)),
        safe_divide(len(lines) - len(set(lines)), len(lines)),
        safe_divide(
            sum(line.endswith(_TERMINAL_PUNCTUATION) for line in lines), len(lines)
        ),
    ]


@cache
def _character_class_table() -> np.ndarray:
    def classify(character: str) -> int:
        category = unicodedata.category(character)
        if category[0] in "LM":
            return _UPPER if category == "Lu" else _LETTER
        if category[0] == "N":
            return _DIGIT
        if character.isspace():
            return _SPACE
        return _PUNCTUATION if character in _PROSE_PUNCTUATION else _SYMBOL

    return np.fromiter(map(classify, map(chr, range(sys.maxunicode + 1))), np.uint8)
