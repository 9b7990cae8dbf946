"""Token ids of whole texts, with each distinct word encoded once by a Python worker."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from strata.llm.tokens import AS_WRITTEN, find_words, text_bytes

#: Distinct words that a worker remembers; then it starts anew.
REMEMBERED = 2_000_000
#: Words encoded at a time; what the tokenizer gives takes far more memory than the ids.
_AT_ONCE = 5_000


def ranges(start: np.ndarray, n: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for n numbers, for each start."""
    return np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())


class Encoder:
    """A tokenizer whose ids come as one array for many texts.

    Where the tokenizer drops white space, no token reaches across it, so texts are put together from
    their words' ids. Others encode each text whole.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core.
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.by_word = self._ids(["  a\tb \n c"])[0] == sum(self._ids(["a", "b", "c"]), [])
        self._forget()

    def _forget(self) -> None:
        self.words, self.at, self.n, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.uint32)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        n, parts = [], [self.ids]
        for at in range(0, len(words), _AT_ONCE):
            found = self._ids(words[at : at + _AT_ONCE])
            n += map(len, found)
            parts.append(np.fromiter((i for x in found for i in x), np.uint32))
        n = np.array(n, np.int64)
        place = np.searchsorted(self.words, hashes)
        self.at = np.insert(self.at, place, self.ids.size + np.cumsum(n) - n)
        self.words, self.n = np.insert(self.words, place, hashes), np.insert(self.n, place, n)
        self.ids = np.concatenate(parts)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and where each text begins and ends among them."""
        if not self.by_word:
            found = self._ids(texts.fill_null("").to_pylist())
            ids = np.fromiter((i for x in found for i in x), np.uint32)
            return ids, np.cumsum([0, *map(len, found)])
        data, bounds = text_bytes(texts)
        words = find_words(data, bounds, AS_WRITTEN)
        distinct, first, which = np.unique(words.hash, return_index=True, return_inverse=True)
        if self.words.size + distinct.size > REMEMBERED:
            self._forget()
        new = ~np.isin(distinct, self.words, assume_unique=True)
        if new.any():
            raw = data.tobytes()
            places = first[new]
            self._learn(distinct[new], [raw[a:b].decode() for a, b in zip(words.start[places].tolist(), words.end[places].tolist())])
        entry = np.searchsorted(self.words, distinct)[which]
        n = self.n[entry].astype(np.int64)
        return self.ids[ranges(self.at[entry], n)], np.insert(np.cumsum(n), 0, 0)[words.first]


_ENCODERS: dict[int, Encoder] = {}


def encoder(definition: str) -> Encoder:
    """The worker's encoder for a tokenizer, kept for later tasks."""
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = Encoder(definition)
    return _ENCODERS[key]
