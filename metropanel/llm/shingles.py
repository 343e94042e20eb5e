"""Word shingles (n-grams)."""

from collections.abc import Iterator, Sequence
from itertools import islice


def sliding_windows(words: Sequence[bytes], width: int) -> Iterator[tuple[bytes, ...]]:
    """Return every window of exactly ``width`` consecutive words, in order and including duplicates."""
    return zip(*(islice(words, start, None) for start in range(width)))


def shingles(words: Sequence[bytes], width: int) -> Iterator[bytes]:
    """Return space-joined word windows. Input shorter than ``width`` yields one shingle, or none if it is empty."""
    return map(b" ".join, sliding_windows(words, min(width, len(words))))
