"""Suffix arrays in numpy, and how long neighbouring suffixes stay equal."""

from __future__ import annotations

import numpy as np

#: Stretches of text that are followed side by side when common prefixes are measured.
LANES = 16_384


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place of ``data``, zeros beyond its end, as numbers that sort like them."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray((len(data),), np.dtype(">u8"), padded, strides=(1,)).astype(np.uint64)


def suffix_array(data: np.ndarray) -> np.ndarray:
    """The places of ``data`` in the order of the text from there on.

    Larsson and Sadakane's refinement: suffixes are sorted by their first eight bytes.
    While some are equal so far, only these are sorted by the rank of what follows,
    which doubles the bytes compared each time.
    """
    first = eight_bytes(data)
    order = np.argsort(first)
    ordered = first[order]
    heads = np.concatenate([[True], ordered[1:] != ordered[:-1]]) if len(data) else np.zeros(0, bool)
    # A suffix has the place of the first one that is equal so far as its rank; beyond the end it is 0.
    rank = np.zeros(len(data) + 1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(heads, np.arange(1, len(data) + 1), 0))
    equal = np.flatnonzero(~(heads & np.append(heads[1:], True)))
    known = 8
    while len(equal):
        suffixes = order[equal]
        group = rank[suffixes]
        key = group * (len(data) + 1) + rank[np.minimum(suffixes + known, len(data))]
        by = np.argsort(key)
        suffixes, key, group = suffixes[by], key[by], group[by]
        order[equal] = suffixes
        heads = np.concatenate([[True], key[1:] != key[:-1]])
        rank[suffixes] = np.maximum.accumulate(np.where(heads, equal + 1, 0))
        equal = equal[~(heads & np.append(heads[1:], True))]
        known *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For each place of ``data``, how many bytes its suffix shares with the one before it in ``order``, up to ``most``.

    Kasai's rule: one place further on, at most one byte less is shared. So each place
    starts from the length found before it. Many stretches of text are followed at once.
    """
    n = len(data)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    # Two ends that differ from each other and from every byte.
    text = np.concatenate([data.astype(np.int16), np.full(most + 1, -1, np.int16)])
    shared = np.zeros(n, np.int64)
    step = -(-n // LANES)
    at = np.arange(0, n, max(step, 1))
    length = np.zeros(len(at), np.int64)
    for _ in range(step):
        inside = at < n
        at, length = at[inside], np.maximum(length[inside] - 1, 0)
        other = before[at]
        length[other < 0] = 0
        growing = np.flatnonzero(other >= 0)
        while len(growing):
            a, b = at[growing] + length[growing], other[growing] + length[growing]
            more = (length[growing] < most) & (a < n) & (b < n)
            more &= text[np.minimum(a, n)] == text[np.minimum(b, n)]
            growing = growing[more]
            length[growing] += 1
        shared[at] = length
        at = at + 1
    return shared


def repeated(data: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes from each place of ``data`` also begin at another place."""
    order = suffix_array(data)
    with_previous = common_prefixes(data, order, length) >= length
    found = with_previous.copy()
    found[order[:-1]] |= with_previous[order[1:]]
    return found
