"""Minimal perfect hashing of fixed-length digests, vectorised with numpy.

Each level hashes the keys not placed so far into a bit array twice their
number; keys that fall on a bit alone are placed there.  The rank of a key's
bit among all set bits is its slot, so n keys get the slots 0 to n-1.
"""

from __future__ import annotations

import numpy as np

DIGEST_BYTES = 32
SLOT = np.dtype([("digest", f"V{DIGEST_BYTES}"), ("winner", "<i8"), ("copies", "<i8")])


def as_words(digests: list[bytes]) -> np.ndarray:
    """Digests as rows of four 64-bit words."""
    return np.frombuffer(b"".join(digests), dtype="<u8").reshape(-1, DIGEST_BYTES // 8)


def _spread(words: np.ndarray, level: int) -> np.ndarray:
    h = np.full(len(words), (level + 1) * 0x9E3779B97F4A7C15 % 2**64, dtype=np.uint64)
    for column in words.T:
        h = (h ^ column) * np.uint64(0xBF58476D1CE4E5B9)
        h ^= h >> np.uint64(31)
    return h


def build(words: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Level sizes, all levels' bits, and for each slot the row of the key it belongs to."""
    left, sizes, bits, owners = np.arange(len(words)), [], [], []
    while len(left):
        size = 2 * len(left)
        at = (_spread(words[left], len(sizes)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(at, minlength=size)[at] == 1
        level = np.zeros(size, dtype=bool)
        level[at[alone]] = True
        owners.append(left[alone][np.argsort(at[alone])])
        sizes.append(size)
        bits.append(level)
        left = left[~alone]
    if not sizes:
        return [], np.zeros(0, dtype=bool), np.zeros(0, dtype=np.int64)
    return sizes, np.concatenate(bits), np.concatenate(owners)


def slots(words: np.ndarray, sizes: list[int], bits: np.ndarray) -> np.ndarray:
    """The slot of each key; a key that was never added gets -1 or another key's slot."""
    found, start = np.full(len(words), -1, dtype=np.int64), 0
    rank = np.cumsum(bits) - 1
    for level, size in enumerate(sizes):
        at = (_spread(words, level) % np.uint64(size)).astype(np.int64) + start
        hit = (found < 0) & bits[at]
        found[hit] = rank[at[hit]]
        start += size
    return found
