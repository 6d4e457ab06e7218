"""A cuckoo filter: a compact set of 64-bit keys that can also forget them."""

from __future__ import annotations

import numpy as np

from listingscope.llm.words import mixed

SLOTS, FIRST_BUCKETS, MAX_MOVES = 4, 64, 200


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mixed(keys) >> np.uint64(48)).astype(np.uint16) | np.uint16(1)  # 0 marks a free slot


def _other(buckets: np.ndarray, fingerprints: np.ndarray, size: int) -> np.ndarray:
    """The second bucket of a fingerprint; applied twice, it leads back."""
    return buckets ^ (mixed(fingerprints.astype(np.uint64)) & np.uint64(size - 1))


class CuckooFilter:
    """Layers of growing size; a key that the last layer has no room for opens the next one."""

    def __init__(self, stored: bytes = b""):
        self.layers: list[np.ndarray] = []
        slots, size = np.frombuffer(stored, dtype=np.uint16).copy(), FIRST_BUCKETS
        while len(slots):
            self.layers.append(slots[:size * SLOTS].reshape(size, SLOTS))
            slots, size = slots[size * SLOTS:], size * 2

    def stored(self) -> bytes:
        return b"".join(layer.tobytes() for layer in self.layers)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """True for every key in the set, and by chance for a few others."""
        prints, found = _fingerprints(keys), np.zeros(len(keys), dtype=bool)
        for layer in self.layers:
            first = keys & np.uint64(len(layer) - 1)
            for bucket in (first, _other(first, prints, len(layer))):
                found |= (layer[bucket] == prints[:, None]).any(axis=1)
        return found

    def _places(self, layer: np.ndarray, key: np.uint64, fingerprint: np.uint16) -> tuple[int, int]:
        first = np.array([key & np.uint64(len(layer) - 1)])
        return int(first[0]), int(_other(first, np.array([fingerprint]), len(layer))[0])

    def add(self, keys: np.ndarray) -> None:
        for key, fingerprint in zip(keys, _fingerprints(keys)):
            if not self.layers or not self._put(self.layers[-1], key, fingerprint):
                size = FIRST_BUCKETS << len(self.layers)
                self.layers.append(np.zeros((size, SLOTS), dtype=np.uint16))
                self._put(self.layers[-1], key, fingerprint)

    def _put(self, layer: np.ndarray, key: np.uint64, fingerprint: np.uint16) -> bool:
        first, second = self._places(layer, key, fingerprint)
        moved: list[tuple[int, int]] = []
        bucket = first if (layer[first] == 0).any() else second
        for move in range(MAX_MOVES):
            free = np.flatnonzero(layer[bucket] == 0)
            if len(free):
                layer[bucket, free[0]] = fingerprint
                return True
            slot = move % SLOTS
            layer[bucket, slot], fingerprint = fingerprint, layer[bucket, slot]
            moved.append((bucket, slot))
            bucket = int(_other(np.array([bucket], dtype=np.uint64), np.array([fingerprint]), len(layer))[0])
        for bucket, slot in reversed(moved):  # no room: put everything back
            layer[bucket, slot], fingerprint = fingerprint, layer[bucket, slot]
        return False

    def remove(self, keys: np.ndarray) -> None:
        """Forget keys, each of which must have been added before.

        Keys that look alike in a layer do so in all smaller ones.  Searching the
        largest layer first therefore never takes a mark that another key needs.
        """
        for key, fingerprint in zip(keys, _fingerprints(keys)):
            for layer in reversed(self.layers):
                place = next(((b, s) for b in self._places(layer, key, fingerprint)
                              for s in np.flatnonzero(layer[b] == fingerprint)), None)
                if place:
                    layer[place] = 0
                    break
