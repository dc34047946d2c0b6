"""64-bit hashing of words and n-grams."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# Fibonacci hashing constant: the odd integer nearest to 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash for each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_text_words(text: bytes) -> np.ndarray:
    """Lowercase ASCII letters, split on ASCII whitespace and hash each word."""
    return hash_words(text.lower().split())


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a hash for each sequence of ``n`` consecutive words."""
    count = max(len(word_hashes) - n + 1, 0)
    ngram_hashes = word_hashes[:count].copy()
    for offset in range(1, n):
        ngram_hashes *= HASH_MULTIPLIER
        ngram_hashes += word_hashes[offset : offset + count]
    return ngram_hashes


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = np.repeat(starts + lengths - np.cumsum(lengths), lengths)
    return offsets + np.arange(len(offsets))
