"""Suffix arrays by induced sorting, and the common prefixes they show.

Suffixes are classified as smaller or larger than their successor.  Once the
leftmost smaller ones are in order, one sweep places all larger suffixes and a
second all smaller ones.  Each sweep works a bucket (first byte) at a time on
whole arrays.
"""

from __future__ import annotations

import numpy as np


def _smaller(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next; the last one is not."""
    n = len(text)
    differs = np.append(text[1:] != text[:-1], True)
    next_change = np.minimum.accumulate(np.where(differs, np.arange(n), n)[::-1])[::-1]
    following = np.append(text, 0)[np.minimum(next_change + 1, n)]
    return (following > text) & (next_change < n - 1)


def _sweep(text, order, ends, smaller, forward: bool) -> None:
    """Place the suffix before each placed one, if it is of the kind this sweep places."""
    step = 1 if forward else -1
    free = (ends[:-1] if forward else ends[1:] - 1).copy()
    if forward:  # what follows the last suffix is the empty one, the smallest
        last = len(text) - 1
        order[free[text[last]]] = last
        free[text[last]] += 1
    for c in range(256) if forward else range(255, -1, -1):
        at, stop = (ends[c], ends[c + 1]) if forward else (ends[c + 1] - 1, ends[c] - 1)
        while at != stop:
            # Of this bucket, what stands now; placing it may add to the bucket's free side.
            until = free[c] if (free[c] - at) * step > 0 else stop
            chunk = order[at:until] if forward else order[until + 1 : at + 1][::-1]
            at = until
            before = chunk[chunk > 0] - 1
            before = before[smaller[before] != forward]
            if len(before):
                first = text[before]
                by_byte = np.argsort(first, kind="stable")
                counts = np.bincount(first, minlength=256)
                within = np.arange(len(before)) - np.repeat(np.cumsum(counts) - counts, counts)
                order[free[first[by_byte]] + step * within] = before[by_byte]
                free += step * counts


def _induce(text, ends, smaller, leftmost) -> np.ndarray:
    """All suffixes in order, given the leftmost smaller ones in order."""
    order = np.full(len(text), -1, np.int64)
    first = text[leftmost]
    by_byte = np.argsort(first, kind="stable")
    counts = np.bincount(first, minlength=256)
    order[np.repeat(ends[1:] - np.cumsum(counts), counts) + np.arange(len(leftmost))] = leftmost[by_byte]
    _sweep(text, order, ends, smaller, True)
    order[smaller[np.maximum(order, 0)] & (order >= 0)] = -1
    _sweep(text, order, ends, smaller, False)
    return order


def _rank_doubling(names: np.ndarray) -> np.ndarray:
    """The order of all suffixes of a string of numbers, by doubling sorted prefixes.

    A suffix's rank is the first place of those it ties with; only ties are sorted again.
    """
    n, width = len(names), 1
    order = np.argsort(names, kind="stable")
    at, key, rank = np.arange(n), names[order], np.empty(n, np.int64)
    while True:
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        sizes = np.diff(np.append(first, len(key)))
        rank[order[at]] = np.repeat(at[first], sizes)
        at = at[np.repeat(sizes > 1, sizes)]
        if not len(at):
            return order
        tied = order[at]
        ahead = np.where(tied + width < n, rank[np.minimum(tied + width, n - 1)] + 1, 0)
        key = rank[tied] * (n + 1) + ahead
        by_key = np.argsort(key, kind="stable")
        order[at], key = tied[by_key], key[by_key]
        width *= 2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of a byte array, in order."""
    text = np.asarray(text, np.uint8)
    if len(text) < 2:
        return np.arange(len(text))
    smaller = _smaller(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    ends = np.append(0, np.cumsum(np.bincount(text, minlength=256)))
    if len(leftmost) > 1:
        order = _induce(text, ends, smaller, leftmost)
        marked = np.zeros(len(text), bool)
        marked[leftmost] = True
        pieces = order[marked[order]]
        reach = np.empty(len(text), np.int64)
        reach[leftmost] = np.append(leftmost[1:], len(text) - 1)
        size = reach[pieces] - pieces + 1
        same, active = size[1:] == size[:-1], None
        active, k = np.flatnonzero(same), 0
        while len(active):
            equal = text[pieces[active] + k] == text[pieces[active + 1] + k]
            same[active[~equal]] = False
            k += 1
            active = active[equal & (size[active] > k)]
        names = np.empty(len(text), np.int64)
        names[pieces] = np.append(0, np.cumsum(~same))
        leftmost = leftmost[_rank_doubling(names[leftmost])]
    return _induce(text, ends, smaller, leftmost)


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each place in ``order``, the length its suffix shares with the one before.

    Lengths are found by text position.  Where the two suffixes follow the
    same byte the length is one less than the position before, so only the
    others are compared.
    """
    n = len(text)
    if not n:
        return np.empty(0, np.int64)
    previous = np.empty(n, np.int64)
    previous[order[0]], previous[order[1:]] = -1, order[:-1]
    at = np.arange(n)
    follows = (at > 0) & (previous > 0) & (text[at - 1] == text[np.maximum(previous, 1) - 1])
    length, active, k = np.zeros(n, np.int64), np.flatnonzero(~follows & (previous >= 0)), 0
    while len(active):
        active = active[np.maximum(active, previous[active]) + k < n]
        active = active[text[active + k] == text[previous[active] + k]]
        k += 1
        length[active] = k
    source = np.maximum.accumulate(np.where(follows, 0, at))
    return np.maximum(length[source] - (at - source), 0)[order]
