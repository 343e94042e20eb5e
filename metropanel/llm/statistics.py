"""Count-based text statistics, and transforms that make them approximately normal for ordinary prose."""

import operator
import string
from collections import Counter

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import log, sqrt

from metropanel.llm.columns import map_values, utf8_bytes
from metropanel.llm.shingles import sliding_windows

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

# Byte values included in each count. Code points are counted by excluding UTF-8 continuation bytes.
BYTE_CLASSES = {
    "word_chars": set(range(256))
    - set(range(0x80, 0xC0))
    - set(string.whitespace.encode()),
    "n_symbols": set(SYMBOLS.encode()),
    "n_capitals": set(string.ascii_uppercase.encode()),
    "n_digits": set(string.digits.encode()),
    "n_punctuation": set(string.punctuation.encode()) - set(SYMBOLS.encode()),
}
COUNT_FIELDS = [
    "n_words",
    "n_distinct_words",
    "n_echo_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *BYTE_CLASSES,
]

# Additive smoothing for text lengths, so that a single character cannot make a short text an outlier.
PADDING_WORDS = 4
PADDING_CHARS = 20
PADDING_LINES = 4

_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for byte in range(256)] for members in BYTE_CLASSES.values()],
    np.int64,
)


def text_counts(text: str) -> Column:
    """Return a struct of ``COUNT_FIELDS`` for a text column, all 0 for null. Words are split on ASCII whitespace.

    - ``word_chars``: code points in words. ``n_symbols``: characters in ``SYMBOLS``.
    - ``n_lines``: non-blank lines. ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words inside any five-word window that occurs more than once.
    - ``n_echo_words``: words identical to the preceding word.
    """
    return map_values(
        _compute_text_counts,
        utf8_bytes(text),
        f"struct<{', '.join(f'{name}: long' for name in COUNT_FIELDS)}>",
    )


def stabilize_variance(counts: Column) -> dict[str, Column]:
    """Return variance-stabilized features: logs of sizes and square roots of ratios. All are finite for any text."""
    words = counts["n_words"] + PADDING_WORDS
    chars = counts["word_chars"] + PADDING_CHARS
    return {
        "length": log(words),
        "word_length": log(chars / words),
        "symbols": sqrt(counts["n_symbols"] / chars),
        "capitals": sqrt(counts["n_capitals"] / chars),
        "digits": sqrt(counts["n_digits"] / chars),
        "punctuation": sqrt(counts["n_punctuation"] / chars),
        "variety": sqrt((counts["n_distinct_words"] + PADDING_WORDS) / words),
        "echoes": sqrt(counts["n_echo_words"] / words),
        "repeated_passages": sqrt(counts["n_repeat_words"] / words),
        "repeated_lines": sqrt(
            counts["n_dup_lines"] / (counts["n_lines"] + PADDING_LINES)
        ),
    }


def _compute_text_counts(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    class_counts = _BYTE_CLASS_MATRIX @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    return (
        len(words),
        len(set(words)),
        sum(map(operator.eq, words, words[1:])),
        _count_repeated_words(words),
        len(lines),
        len(lines) - len(set(lines)),
        *class_counts.tolist(),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(map(b" ".join, sliding_windows(words, REPEAT_WINDOW)))
    occurrences = Counter(ngrams)
    if len(occurrences) == len(ngrams):
        return 0
    starts = [start for start, ngram in enumerate(ngrams) if occurrences[ngram] > 1]
    return REPEAT_WINDOW + int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum())
