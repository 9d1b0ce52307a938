"""Suffix arrays by induced sorting, with numpy moving a bucket at a time."""

from __future__ import annotations

import numpy as np

SEPARATOR = 255  # never occurs in UTF-8


def _types(t: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one after it. ``t`` ends in a
    unique smallest symbol."""
    rise = np.ones(len(t), dtype=np.int8)
    rise[:-1] = np.sign(t[1:] - t[:-1])
    settled = np.where(rise != 0, np.arange(len(t), dtype=np.int32), np.int32(len(t) - 1))
    return rise[np.minimum.accumulate(settled[::-1])[::-1]] > 0


def _induce(t: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost-smaller ones in order; if these
    are in any order, only their substrings come out sorted. The
    larger suffixes follow from left to right, then the smaller ones from right
    to left; each pass takes whole buckets of one first symbol."""
    sizes = np.bincount(t)
    end = np.cumsum(sizes)
    begin = end - sizes
    order = np.full(len(t), -1, dtype=np.int32)
    kept = np.bincount(t[leftmost], minlength=len(sizes))
    at = end - kept
    leftmost = leftmost[np.argsort(t[leftmost], kind="stable")]
    starts = np.cumsum(kept) - kept
    order[at[t[leftmost]] + np.arange(len(leftmost)) - starts[t[leftmost]]] = leftmost

    def send(suffixes: np.ndarray, wanted: bool) -> None:
        before = suffixes[suffixes > 0] - 1
        before = before[smaller[before] == wanted]
        if not len(before):
            return
        symbol = t[before]
        by_symbol = np.argsort(symbol, kind="stable")
        counts = np.bincount(symbol, minlength=len(sizes))
        rank = np.arange(len(before)) - np.repeat(np.cumsum(counts) - counts, counts)
        symbol, before = symbol[by_symbol], before[by_symbol]
        if wanted:
            order[fill[symbol] - 1 - rank] = before
            fill[:] -= counts
        else:
            order[fill[symbol] + rank] = before
            fill[:] += counts

    fill = begin.copy()
    for c in np.flatnonzero(sizes):
        done = begin[c]
        while done < fill[c]:
            new, done = order[done:fill[c]].copy(), fill[c]
            send(new, False)
        send(order[at[c]:end[c]], False)
    larger_end = fill.copy()
    fill = end.copy()
    for c in np.flatnonzero(sizes)[::-1]:
        done = end[c]
        while done > fill[c]:
            new, done = order[fill[c]:done][::-1].copy(), fill[c]
            send(new, True)
        send(order[begin[c]:larger_end[c]][::-1], True)
    order[0] = len(t) - 1
    return order


def _same_substrings(t: np.ndarray, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Whether ``length`` symbols from ``a`` and from ``b`` on are equal."""
    same, left, step = np.ones(len(a), dtype=bool), np.arange(len(a)), 0
    while len(left):
        equal = t[a[left] + step] == t[b[left] + step]
        same[left[~equal]] = False
        step += 1
        left = left[equal & (length[left] > step)]
    return same


def suffix_order(data: np.ndarray) -> np.ndarray:
    """The suffixes of ``data`` (bytes) in order. Where suffixes are equal up to
    a separator, their order is arbitrary.

    Suffixes smaller than their neighbours on both sides are the leftmost-smaller
    ones. Their substrings up to the next such suffix are sorted by inducing, and
    named; the string of names is sorted in turn, by doubling the compared
    length, and from that order all suffixes are induced.
    """
    t = np.zeros(len(data) + 1, dtype=np.int16)  # numpy sorts 16-bit symbols by radix
    t[:-1] = data
    t[:-1] += 1
    smaller = _types(t)
    leftmost = np.flatnonzero(smaller & ~np.append(True, smaller[:-1])).astype(np.int32)
    order = _induce(t, smaller, leftmost)
    is_leftmost = np.zeros(len(t), dtype=bool)
    is_leftmost[leftmost] = True
    by_substring = order[is_leftmost[order]]
    place = np.zeros(len(t), dtype=np.int32)
    place[leftmost] = np.arange(len(leftmost))
    length = np.append(np.diff(leftmost) + 1, 1)[place[by_substring]]
    same = np.zeros(len(by_substring), dtype=bool)
    equal_length = np.flatnonzero(length[1:] == length[:-1]) + 1
    same[equal_length] = _same_substrings(t, by_substring[equal_length - 1], by_substring[equal_length], length[equal_length])
    separators = np.append(0, np.cumsum(t == SEPARATOR + 1))
    closing = separators[np.minimum(by_substring + length, len(t))] > separators[by_substring]
    same &= ~closing
    names = np.zeros(len(leftmost), dtype=np.int64)
    names[place[by_substring]] = np.cumsum(~same)
    return _induce(t, smaller, leftmost[_order_names(names)])[1:]


def _order_names(names: np.ndarray) -> np.ndarray:
    """The suffixes of a string of names in order. Each step sorts those still
    tied by what follows after the length compared so far."""
    order = np.argsort(names, kind="stable")
    first = np.append(True, names[order[1:]] != names[order[:-1]])
    rank = np.empty(len(names) + 1, dtype=np.int64)
    rank[-1] = -1
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))
    step = 1
    while True:
        tied = np.flatnonzero(~(first & np.append(first[1:], True)))
        if not len(tied):
            return order
        rows = order[tied]
        after = rank[np.minimum(rows + step, len(names))]
        by_next = np.argsort(rank[rows] * (len(names) + 1) + after)
        rows, after, group = rows[by_next], after[by_next], rank[rows[by_next]]
        order[tied] = rows
        first[tied] = np.append(True, (after[1:] != after[:-1]) | (group[1:] != group[:-1]))
        new = np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))
        rank[rows] = new[tied]
        step *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position, the suffix before its own in the order (or -1) and how
    many bytes the two share.

    Where the position before has the neighbouring partner and the same byte, the
    shared length is one less than there, so only other positions are compared.
    """
    before = np.full(len(data), -1, dtype=np.int64)
    before[order[1:]] = order[:-1]
    here = np.arange(len(data))
    follows = np.append(False, (before[1:] == before[:-1] + 1) & (before[1:] > 0))
    follows[follows] = data[here[follows] - 1] == data[before[follows] - 1]
    own = np.flatnonzero(~follows)
    padded = np.append(data, np.zeros(8, dtype=np.uint8))
    words = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))  # the eight bytes from each position on
    shared, left = np.zeros(len(own), dtype=np.int64), np.flatnonzero(before[own] >= 0)
    while len(left):
        a, b = own[left] + shared[left], before[own[left]] + shared[left]
        inside = np.minimum(len(data) - np.maximum(a, b), 8)
        differ = words[np.minimum(a, len(data))] ^ words[np.minimum(b, len(data))]
        lowest = np.frexp((differ & (~differ + np.uint64(1))).astype(np.float64))[1] - 1
        equal = np.minimum(np.where(differ > 0, lowest // 8, 8), np.maximum(inside, 0))
        shared[left] += equal
        left = left[equal == 8]
    last = np.maximum.accumulate(np.where(follows, 0, here))
    full = np.zeros(len(data), dtype=np.int64)
    full[own] = shared
    return before, full[last] - (here - last)
