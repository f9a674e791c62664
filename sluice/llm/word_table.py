"""Ids of distinct words, encoded once and joined back by position."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from itertools import chain

import numpy as np

TABLE_CHARS = 6_000_000  # of distinct words kept before the table starts anew


def flattened(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in one array, and each list's length."""
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int32, int(sizes.sum())), sizes


class _Rows(dict):
    """Row numbers of words; a word that is looked up for the first time gets the next one."""

    def __missing__(self, word: Hashable) -> int:
        row = self[word] = len(self)
        return row


class WordTable:
    """Looks words up in one flat array of ids; ``encode`` is asked for each distinct word once.

    ``encode`` gives the ids of many words in one array, and how many each word has.
    ``fixed`` are entries with given ids that ``encode`` never sees. The table
    starts anew beyond ``most_chars`` of distinct words.
    """

    def __init__(self, encode: Callable[[list], tuple[np.ndarray, np.ndarray]], fixed: dict[Hashable, list[int]], most_chars: int = TABLE_CHARS):
        self.encode, self.fixed, self.most_chars = encode, fixed, most_chars
        self._clear()

    def _clear(self) -> None:
        self.chars, self.rows = 0, _Rows(zip(self.fixed, range(len(self.fixed))))
        self.flat, sizes = flattened(list(self.fixed.values()))
        self.starts = np.append(0, np.cumsum(sizes))

    def ids(self, words: list) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words in order, and where each word's ids begin (and the last ones end)."""
        if self.chars > self.most_chars:
            self._clear()
        known = len(self.rows)
        at = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))
        if len(self.rows) > known:
            new = [words[i] for i in _first_places(at, known)]
            flat, sizes = self.encode(new)
            self.flat = np.concatenate((self.flat, flat))
            self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum(sizes)))
            self.chars += sum(map(len, new))
        sizes = self.starts[at + 1] - self.starts[at]
        offsets = np.concatenate(([0], np.cumsum(sizes)))
        return self.flat[np.repeat(self.starts[at] - offsets[:-1], sizes) + np.arange(offsets[-1])], offsets


def _first_places(rows: np.ndarray, known: int) -> list[int]:
    """Where each row number from ``known`` on stands first; they appear in rising order."""
    highest = np.maximum.accumulate(np.append(known - 1, rows))
    return np.flatnonzero(np.diff(highest)).tolist()
