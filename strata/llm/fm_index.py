"""A compressed full-text index (FM-index) over a wavelet tree of packed bits."""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order; prefixes of doubling length are ranked until all differ."""
    rank, span = np.unique(text, return_inverse=True)[1].astype(np.int64), 1
    while text.size and rank.max() < text.size - 1:
        later = np.zeros(text.size, np.int64)
        later[:-span] = rank[span:] + 1
        rank = np.unique(rank * (text.size + 1) + later, return_inverse=True)[1]
        span *= 2
    return np.argsort(rank)


class WaveletTree:
    """Counts how often a symbol occurs before a place, with one packed bit vector for each bit of
    the symbols. At each level symbols with a 0 go before those with a 1."""

    def __init__(self, symbols: np.ndarray, bits: int) -> None:
        self.levels = []
        for b in range(bits - 1, -1, -1):
            ones = (symbols >> b) & 1 == 1
            packed = np.zeros((symbols.size // 64 + 1) * 8, np.uint8)
            packed[: (symbols.size + 7) // 8] = np.packbits(ones, bitorder="little")
            words = packed.view(np.uint64)
            before = np.insert(np.cumsum(np.bitwise_count(words), dtype=np.int64), 0, 0)[:-1]
            self.levels.append((b, words, before, symbols.size - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def descend(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        for b, words, before, zeros in self.levels:
            block = places >> 6
            below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[block] + np.bitwise_count(words[block] & below)
            places = np.where((symbols >> b) & 1 == 1, zeros + ones, places - ones)
        return places


class FMIndex:
    """Backward search over texts that lie one after the other; no match crosses from one to the next."""

    def __init__(self, texts: np.ndarray, bounds: np.ndarray) -> None:
        alphabet, symbols = np.unique(texts, return_inverse=True)
        # Every text ends in a 0, which no pattern has.
        self.starts = bounds[:-1] + np.arange(bounds.size - 1)
        self.text = np.zeros(texts.size + bounds.size - 1, np.int64)
        self.text[np.arange(texts.size) + np.repeat(np.arange(bounds.size - 1), np.diff(bounds))] = symbols + 1
        self.order = suffix_order(self.text)
        self.first = np.insert(np.cumsum(np.bincount(self.text, minlength=alphabet.size + 1)), 0, 0)
        self.tree = WaveletTree(self.text[self.order - 1], int(alphabet.size).bit_length())
        known = np.arange(alphabet.size + 1)
        self.origin = self.tree.descend(known, np.zeros(known.size, np.int64))

    def matches(self, places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of `order` whose suffixes start as the index's own text does at each place,
        for `length` symbols. Where only one suffix is left before that, it is the place's own."""
        low, high = np.zeros(places.size, np.int64), np.full(places.size, self.order.size)
        active = np.arange(places.size)
        for back in range(length - 1, -1, -1):
            c = self.text[places[active] + back]
            both = self.tree.descend(np.tile(c, 2), np.concatenate([low[active], high[active]]))
            low[active], high[active] = (both.reshape(2, -1) - self.origin[c] + self.first[c])
            active = active[high[active] - low[active] > 1]
            if not active.size:
                break
        return low, high
