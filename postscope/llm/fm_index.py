"""An FM-index over sequences of integers, searched for many patterns at once.

The Burrows-Wheeler transform is kept in a wavelet matrix of packed bits, so a
backward step costs two rank queries for each bit of the alphabet."""

from __future__ import annotations

import numpy as np

_ONE = np.uint64(1)


class WaveletMatrix:
    """Counts how often a symbol occurs before a place of a sequence."""

    def __init__(self, symbols: np.ndarray, alphabet: int) -> None:
        self.levels: list[tuple[int, np.ndarray, np.ndarray, int]] = []
        for shift in reversed(range(max(int(alphabet - 1).bit_length(), 1))):
            ones = (symbols >> shift) & 1 == 1
            padded = np.zeros((len(ones) // 64 + 1) * 64, bool)
            padded[: len(ones)] = ones
            words = np.packbits(padded, bitorder="little").view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((shift, words, before, int(len(ones) - ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        self.start = self._follow(np.arange(alphabet), np.zeros(alphabet, np.int64))

    def _follow(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        for shift, words, before, zeros in self.levels:
            word = place >> 6
            low = (_ONE << (place & 63).astype(np.uint64)) - _ONE
            ones = before[word] + np.bitwise_count(words[word] & low)
            place = np.where((symbol >> shift) & 1 == 1, zeros + ones, place - ones)
        return place

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Occurrences of each symbol before each place."""
        return self._follow(symbol, place) - self.start[symbol]


class FMIndex:
    """Finds where patterns of up to 32 symbols first occur in ``text``, which
    must end with a 0 that no pattern holds."""

    def __init__(self, text: np.ndarray) -> None:
        n = len(text)
        # Suffixes in order of their first 32 symbols, doubling the length compared.
        rank, length = text.astype(np.int64), 1
        while length < 32:
            after = np.zeros(n, np.int64)
            after[:-length] = rank[length:] + 1
            key = rank * (int(rank.max()) + 2) + after
            order = np.argsort(key, kind="stable")
            step = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
            rank = np.empty(n, np.int64)
            rank[order] = step
            length *= 2
        self.suffixes = np.argsort(rank, kind="stable")
        alphabet = int(text.max()) + 1
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=alphabet))])
        self.bwt = WaveletMatrix(text[self.suffixes - 1], alphabet)
        self.text = text

    def matching(self, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Search the ``length`` symbols before each of ``ends`` backwards.

        Returns how many of them occur a second time (the matching statistic, at
        most ``length``) and the first place where all of them occur, or -1."""
        count, earliest = np.zeros(len(ends), np.int64), np.full(len(ends), -1, np.int64)
        live = np.arange(len(ends))
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), len(self.text), np.int64)
        for step in range(1, length + 1):
            symbol = self.text[ends[live] - step]
            low = self.first[symbol] + self.bwt.rank(symbol, low)
            high = self.first[symbol] + self.bwt.rank(symbol, high)
            again = high - low > 1
            live, low, high = live[again], low[again], high[again]
            count[live] = step
        earliest[live] = self._least(low, high)
        return count, earliest

    def _least(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The smallest place among each range of sorted suffixes."""
        least, best, span = np.zeros(len(low), np.int64), self.suffixes, 1
        while len(best):
            here = (high - low >= span) & (high - low < 2 * span)
            least[here] = np.minimum(best[low[here]], best[high[here] - span])
            best, span = np.minimum(best[:-span], best[span:]), 2 * span
        return least
