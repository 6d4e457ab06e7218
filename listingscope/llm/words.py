"""Word hashes of whole texts, for operators that compare runs of words with numpy."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values; a one-to-one mapping."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive words, in order."""
    n = max(0, len(words) - length + 1)
    h = np.zeros(n, dtype=np.uint64)
    for i in range(length):
        h = mixed(h + words[i:n + i] + _STEP) if i % 4 == 3 else (h + words[i:n + i]) * _STEP
    return mixed(h)


def shingles(text: str | None, length: int = 5) -> np.ndarray:
    """Distinct hashed runs of words, A-Z in lower case; a shorter text is one run."""
    words = word_hashes((text or "").encode().lower().split())
    return np.unique(run_hashes(words, min(length, len(words)))) if len(words) else words
