"""Numeric rows for words, computed once per distinct word and remembered by the worker."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# Beyond so many words a worker forgets them all and starts anew, which only costs time.
REMEMBERED_WORDS = 500_000


class WordTable:
    """Looks up the rows that ``compute`` gives for lists of distinct words."""

    def __init__(self, compute: Callable[[list[bytes]], np.ndarray], width: int):
        self.compute, self.width = compute, width
        self._forget()

    def _forget(self) -> None:
        self._known: dict[bytes, int] = {}
        self._table = np.zeros((0, self.width), np.float32)

    def __getstate__(self) -> dict:
        return {"compute": self.compute, "width": self.width}

    def __setstate__(self, state: dict) -> None:
        self.__init__(**state)

    def rows(self, texts: list[list[bytes]]) -> np.ndarray:
        """The rows of all words of the texts, one after the other."""
        distinct = set().union(*texts)
        if len(self._known.keys() | distinct) > REMEMBERED_WORDS:
            self._forget()
        new = list(distinct - self._known.keys())
        if new:
            self._known.update(zip(new, range(len(self._table), len(self._table) + len(new))))
            self._table = np.concatenate([self._table, self.compute(new)])
        get = self._known.__getitem__
        places = [np.fromiter(map(get, text), np.int64, len(text)) for text in texts]
        return self._table[np.concatenate([np.zeros(0, np.int64), *places])]


def character_runs(joined: np.ndarray, size: int, bits: int) -> np.ndarray:
    """A bucket for each run of bytes, by start, among words that line feeds (10) separate.

    A run may begin or end with the line feed at a word's edge; runs over it have none (-1).
    """
    n = len(joined) - size + 1
    code = np.zeros(n, np.uint64)
    over = np.zeros(n, bool)
    for i in range(size):
        part = joined[i : n + i]
        code = code * np.uint64(257) + part
        if 0 < i < size - 1:
            over |= part == 10
    code = (code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)
    return np.where(over, -1, code.astype(np.int64))


def join_words(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The words in one array, each after a line feed, and where each one's part starts."""
    joined = np.frombuffer(b"\n" + b"\n".join(words) + b"\n" * 8, np.uint8)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    return joined, np.cumsum(lengths + 1) - lengths - 1
