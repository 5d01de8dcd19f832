"""An FM-index over numbered words: counts and finds phrases by backward
search through the ranks of a wavelet matrix.

The text is a row of segments, each closed by a 0.  Two suffixes are compared
up to their first 0 only, and equal ones keep their order in the text, so the
work of sorting depends on the length of the segments and not on how often
whole passages repeat.
"""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray, bits: int) -> np.ndarray:
    """Start positions of all suffixes of ``text`` (ending in 0) in order."""
    n = len(text)
    key, depth = text.astype(np.int64), 1
    while 2 * depth * bits <= 62:
        # A key holds the next `depth` words, and only zeros after a segment's end.
        following = np.zeros(n, np.int64)
        following[:-depth] = key[depth:]
        open_ended = (key & ((1 << bits) - 1)) != 0
        key = (key << (depth * bits)) | np.where(open_ended, following, 0)
        depth *= 2
    order = np.argsort(key, kind="stable")
    key = key[order]
    own = np.ones(n + 1, bool)  # where a group of equal suffixes begins
    own[1:n] = (key[1:] != key[:-1]) | ((key[1:] & ((1 << bits) - 1)) == 0)
    places, rank = np.arange(n), np.empty(n, np.int64)
    while True:
        rank[order] = np.maximum.accumulate(np.where(own[:-1], places, 0))
        tied = np.flatnonzero(~(own[:-1] & own[1:]))
        if not len(tied):
            return order
        suffixes = order[tied]
        key = rank[suffixes] * n + rank[suffixes + depth]
        by_key = np.argsort(key, kind="stable")
        order[tied], key = suffixes[by_key], key[by_key]
        own[tied[1:]] = key[1:] != key[:-1]
        depth *= 2


class FMIndex:
    """``text`` holds numbers from 1 to ``largest``; a 0 closes each segment."""

    def __init__(self, text: np.ndarray, largest: int, sample_every: int = 8):
        self.bits = max(1, int(largest).bit_length())
        order = suffix_order(text, self.bits)
        self.before = text[order - 1]  # the word before each suffix, in suffix order
        counts = np.bincount(text, minlength=largest + 2)
        self.first_row = np.concatenate([[0], np.cumsum(counts)])
        # Positions are kept for every few words and for each segment's first.
        sampled = (order % sample_every == 0) | (self.before == 0)
        self.sampled, self.samples_before = sampled, np.cumsum(sampled) - 1
        self.positions = order[sampled]
        self.zeros: list[np.ndarray] = []
        rest = self.before
        for level in range(self.bits - 1, -1, -1):
            high = (rest >> level & 1).astype(bool)
            self.zeros.append(np.concatenate([[0], np.cumsum(~high)]).astype(np.int32))
            rest = np.concatenate([rest[~high], rest[high]])

    def _descend(self, words: np.ndarray, rows: np.ndarray) -> np.ndarray:
        for level, zeros in zip(range(self.bits - 1, -1, -1), self.zeros):
            below = zeros[rows]
            rows = np.where(words >> level & 1, zeros[-1] + rows - below, below)
        return rows

    def rank(self, words: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """How often each word stands before one of the first ``rows`` suffixes."""
        return self._descend(words, rows) - self._descend(words, np.zeros_like(rows))

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First row and end row of the suffixes that begin with each phrase
        (one a row of ``phrases``, filled up at the end)."""
        last = phrases[np.arange(len(phrases)), lengths - 1]
        low, high = self.first_row[last], self.first_row[last + 1]
        live = np.flatnonzero(low < high)
        for step in range(2, phrases.shape[1] + 1):
            live = live[(lengths[live] >= step) & (low[live] < high[live])]
            if not len(live):
                break
            word = phrases[live, lengths[live] - step]
            start = self.first_row[word]
            low[live] = start + self.rank(word, low[live])
            high[live] = start + self.rank(word, high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of the suffix in each row: step back word by word to
        the nearest one whose position is kept."""
        found, rows = np.zeros(len(rows), np.int64), rows.copy()
        open_rows, steps = np.arange(len(rows)), 0
        while len(open_rows):
            at = rows[open_rows]
            known = self.sampled[at]
            found[open_rows[known]] = self.positions[self.samples_before[at[known]]] + steps
            open_rows, at = open_rows[~known], at[~known]
            word = self.before[at]
            rows[open_rows] = self.first_row[word] + self.rank(word, at)
            steps += 1
        return found
