"""Word splitting and 64-bit hashing of words and word n-grams."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# An odd constant with evenly mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(text: bytes) -> np.ndarray:
    """Hash each word after lowercasing its ASCII letters."""
    words = text.lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def extend(hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Combine each sequence's hash with the hash of its next element."""
    mixed = (hashes + np.uint64(1)) * _HASH_MULTIPLIER
    return (mixed ^ mixed >> np.uint64(29)) + next_hashes


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return the hash of each word n-gram, in text order."""
    hashes = word_hashes
    for offset in range(1, n):
        hashes = extend(hashes[:-1], word_hashes[offset:])
    return hashes
