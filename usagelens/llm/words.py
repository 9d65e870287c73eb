"""Words and word shingles of a text as 64-bit numbers, for use inside tasks."""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import xxhash

SHINGLE_WORDS = 5

_WORD = re.compile(r"\w+")
_MIX = np.uint64(0x9E3779B97F4A7C15)
_REMEMBERED_WORDS = 400_000


class _WordNumbers(dict):
    """Word to number; forgets everything when full, so that a worker's memory stays bounded."""

    def __missing__(self, word: str | bytes) -> int:
        if len(self) >= _REMEMBERED_WORDS:
            self.clear()
        number = self[word] = xxhash.xxh3_64_intdigest(word)
        return number


_NUMBERS = _WordNumbers()


def word_numbers(text: str | None) -> np.ndarray:
    """One number per word of the lower-cased text, in order."""
    words = _WORD.findall(text.lower()) if text else []
    return np.fromiter(map(_NUMBERS.__getitem__, words), np.uint64, len(words))


def token_numbers(tokens: Iterable[bytes], count: int = -1) -> np.ndarray:
    """One number per token, in order; ``count`` is how many there are, if known."""
    return np.fromiter(map(_NUMBERS.__getitem__, tokens), np.uint64, count)


def mixed(numbers: np.ndarray) -> np.ndarray:
    """Spreads what numbers differ in over all of their bits; no two numbers become one."""
    numbers = (numbers ^ (numbers >> np.uint64(32))) * _MIX
    numbers = (numbers ^ (numbers >> np.uint64(29))) * _MIX
    return numbers ^ (numbers >> np.uint64(32))


def shingles(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """One number per run of ``size`` words, in order.

    A text of fewer words, but at least one, has a single shingle of all its words.
    """
    words = word_numbers(text)
    if not len(words):
        return words
    size = min(size, len(words))
    runs = len(words) - size + 1
    mixed = np.zeros(runs, np.uint64)
    for k in range(size):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _MIX + words[k : k + runs]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * _MIX
    return mixed ^ (mixed >> np.uint64(29))


def min_hash_multipliers(count: int, seed: int = 1) -> np.ndarray:
    """Odd multipliers; ``number * multiplier`` permutes the 64-bit numbers."""
    return np.random.default_rng(seed).integers(0, 2**63, count, np.uint64) * np.uint64(2) + np.uint64(1)


def permuted(numbers: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """One row per multiplier, holding each number's place in that permutation."""
    product = numbers[None, :] * multipliers[:, None]
    return (product ^ (product >> np.uint64(32))) * _MIX
