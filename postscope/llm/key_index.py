"""A minimal perfect hash over integer keys.

n keys map to the slots 0..n-1 without gaps, at about three bits a key and
without storing the keys.  Each level hashes the keys into twice as many places
as there are keys; those alone in their place are settled, the others go on to
the next level.  A key's slot is the number of settled places before its own.
A 16-bit fingerprint in each slot turns away keys that were never added, all
but one in 65,536."""

from __future__ import annotations

import numpy as np

_WORD = np.uint64(64)


def _hash(keys: np.ndarray, seed: int) -> np.ndarray:
    """A one-to-one mix of 64-bit integers, another for each seed."""
    x = keys.astype(np.int64).view(np.uint64) + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class KeyIndex:
    """Finds the slot of a key in constant time; see ``build`` and ``find``."""

    def __init__(self, levels: np.ndarray, words: np.ndarray, fingerprints: np.ndarray) -> None:
        self.levels = levels  # words of each level
        self.words = words  # settled places, one bit each
        self.fingerprints = fingerprints
        self._before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    @classmethod
    def build(cls, keys: np.ndarray) -> KeyIndex:
        """The index of distinct integer ``keys``."""
        rest, levels, words = keys.astype(np.int64), [], []
        while len(rest):
            n = len(rest) // 32 + 1
            place = _hash(rest, len(levels)) % np.uint64(64 * n)
            alone = np.bincount(place.astype(np.int64), minlength=64 * n) == 1
            levels.append(n)
            words.append(np.packbits(alone, bitorder="little").view("<u8"))
            rest = rest[~alone[place.astype(np.int64)]]
        index = cls(
            np.array(levels, dtype=np.int64),
            np.concatenate(words) if words else np.zeros(0, "<u8"),
            np.zeros(len(keys), np.uint16),
        )
        index.fingerprints[index._slots(keys)] = _hash(keys, -2).astype(np.uint16)
        return index

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 where no level knows the key."""
        slots, at = np.full(len(keys), -1, np.int64), 0
        rest = np.arange(len(keys))
        for level, n in enumerate(self.levels):
            place = _hash(keys[rest], level) % np.uint64(64 * n)
            word, bit = (place // _WORD).astype(np.int64) + at, place % _WORD
            found = (self.words[word] >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            slots[rest[found]] = (self._before[word] + below)[found]
            rest, at = rest[~found], at + int(n)
        return slots

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, or -1 for a key that is not in the index."""
        keys = np.asarray(keys, dtype=np.int64)
        slots = self._slots(keys)
        known = slots >= 0
        known[known] = self.fingerprints[slots[known]] == _hash(keys[known], -2).astype(np.uint16)
        return np.where(known, slots, -1)
