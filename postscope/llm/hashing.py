"""Hashes of words and of runs of consecutive words."""

from __future__ import annotations

import numpy as np
import xxhash

FACTOR = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xD6E8FEB86659FD93)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word."""
    digests = b"".join(map(xxhash.xxh3_64_digest, words))  # each is eight bytes, the highest first
    return np.frombuffer(digests, ">u8").astype(np.uint64)


def rolling(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` words; none if ``size`` is 0."""
    if not size or len(hashes) < size:
        return np.zeros(0, np.uint64)
    rolled = np.full(len(hashes) - size + 1, size, np.uint64)
    for k in range(size):
        rolled = rolled * FACTOR + hashes[k : len(rolled) + k]
        rolled ^= rolled >> np.uint64(29)
    return rolled * MIX


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The distinct hashes in ascending order."""
    ordered = np.sort(hashes)
    first = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=first[1:])
    return ordered[first]
