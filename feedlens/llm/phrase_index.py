"""An FM-index over word ids: counts and locates phrases by backward search.

The indexed text is a sequence of runs of words, each run ended by a 0. Runs are
separate strings, so suffixes are compared up to their run's end and equal ones
keep the order of the text.
"""

from __future__ import annotations

import numpy as np

#: One in this many text positions keeps its place in the suffix order.
SAMPLED = 8


def _first_words(text: np.ndarray, bits: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Each suffix's first ``k`` words in one integer, and whether its run goes on after them."""
    key, alive = text.astype(np.int64), text > 0
    for j in range(1, k):
        following = np.zeros_like(key)
        following[:-j] = text[j:]
        key = (key << bits) | np.where(alive, following, 0)
        alive &= following > 0
    return key, alive


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Positions of ``text`` (ending in 0) in the order of their suffixes, by prefix doubling."""
    bits = max(1, int(text.max()).bit_length())
    k = max(1, min(62 // bits, len(text) - 1))
    key, alive = _first_words(text, bits, k)
    order = np.argsort(key, kind="stable")
    tied = np.zeros(len(text), bool)
    ordered = key[order]
    same = ordered[1:] == ordered[:-1]
    tied[1:] |= same
    tied[:-1] |= same
    tied &= alive[order]
    # A suffix has the rank of the first one it is still tied with.
    places = np.arange(len(text))
    first = np.where(tied & np.r_[False, same], 0, places)
    rank = np.empty_like(places)
    rank[order] = np.maximum.accumulate(first)
    rows = np.flatnonzero(tied)
    while len(rows):
        at = order[rows]
        major, minor = rank[at], rank[at + k]
        by = np.lexsort((at, minor, major))
        at, major, minor = at[by], major[by], minor[by]
        order[rows] = at
        same = (major[1:] == major[:-1]) & (minor[1:] == minor[:-1])
        rank[at] = np.maximum.accumulate(np.where(np.r_[False, same], 0, rows))
        rows = rows[np.r_[False, same] | np.r_[same, False]]
        k *= 2
    return order


class PhraseIndex:
    """Backward search over a text of word ids (1 and up, runs ended by 0)."""

    def __init__(self, text: np.ndarray):
        order = suffix_array(text)
        before = text[order - 1]
        self.bits = max(1, int(text.max()).bit_length())
        self.starts = np.r_[0, np.cumsum(np.bincount(text, minlength=1 << self.bits))]
        # The wavelet tree, one level for each bit: how many ones precede each place. Zeros then move to the front.
        self.levels = []
        level = before
        for bit in reversed(range(self.bits)):
            ones = (level >> bit & 1).astype(bool)
            counts = np.zeros(len(level) + 1, np.int32)
            np.cumsum(ones, out=counts[1:])
            self.levels.append((bit, counts, len(level) - int(counts[-1])))
            level = np.concatenate([level[~ones], level[ones]])
        self.before = before
        # Besides every SAMPLED-th position, the first of each run is kept: the way back ends there.
        self.kept = (order % SAMPLED == 0) | (before == 0)
        self.kept_before = np.r_[0, np.cumsum(self.kept)]
        self.positions = order[self.kept]

    def _step(self, words: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Where suffixes that follow ``words`` and sort before ``places`` end, once the word is put in front."""
        at, origin = places, np.zeros_like(places)
        for bit, ones, zeros in self.levels:
            set_ = (words >> bit & 1).astype(bool)
            at = np.where(set_, zeros + ones[at], at - ones[at])
            origin = np.where(set_, zeros + ones[origin], origin - ones[origin])
        return self.starts[words] + at - origin

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of ``phrases`` (padded with 0 in front), the range of suffixes that start with it."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.before), np.int64)
        high[(phrases >= 1 << self.bits).any(axis=1)] = 0  # such words are not in the text
        open_ = np.arange(len(phrases))
        for column in reversed(range(phrases.shape[1])):
            open_ = open_[(phrases[open_, column] > 0) & (low[open_] < high[open_])]
            if not len(open_):
                break
            words = phrases[open_, column]
            low[open_] = self._step(words, low[open_])
            high[open_] = self._step(words, high[open_])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The text position of the suffix in each of ``rows``: back word by word to a kept position."""
        found = np.zeros(len(rows), np.int64)
        walking, at, steps = np.arange(len(rows)), rows.astype(np.int64), 0
        while len(walking):
            kept = self.kept[at]
            found[walking[kept]] = self.positions[self.kept_before[at[kept]]] + steps
            walking, at, steps = walking[~kept], at[~kept], steps + 1
            at = self._step(self.before[at], at)
        return found
